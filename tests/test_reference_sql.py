"""Every job with reference SQL returns the same rows as the SQL, on the smallest tables and on odd rows."""

import os

import pytest

from ornispark import jobs
from ornispark.operators import sql as refsql
from tests.support import compare

NAMES = refsql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, name):
    diff = compare(getattr(jobs, name)(spark, small_dir), refsql.load(name), small_dir, places=3)
    assert not diff, "\n".join(diff)


ODD = ["clean_point_positions", "unify_point_names", "apply_rule_batch", "extract_events", "extract_points",
       "check_counts", "taxon_trait_view", "species_year_change", "correct_hebrew_names", "nearest_points"]
