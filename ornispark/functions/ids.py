"""Stable surrogate ids derived from natural keys.

An id is the MD5 digest of the entity kind and its key values, laid out like
a UUID. Each value is tagged as null or as a length-prefixed text, so a null
differs from an empty text and no two keys can collide by concatenation.
Reruns, other partitionings and incremental loads give the same id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tagged(c: Column) -> Column:
    s = c.cast("string")
    return F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(s).cast("string"), F.lit(":"), s))


def stable_id(kind: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[_tagged(c) for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
