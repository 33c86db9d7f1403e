"""Operators that prepare a text corpus for language-model training.

Functions of this package travel to the executors inside each job, so a cluster
needs no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
