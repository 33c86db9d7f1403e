"""Small hand-built cases for the rules each job must keep.

All survey rows, names and positions below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.functions import geo
from ornispark.operators import analytics as A
from ornispark.operators import corrections as K
from ornispark.operators import monitoring as M
from ornispark.operators import quality as Q
from ornispark.operators import references as R
from ornispark.operators import spatial as S
from ornispark.operators import taxonomy as TX
from ornispark.operators import traits as TR
from ornispark.plans.cleaning import clean_survey
from ornispark.schema import SURVEY_SCHEMA, WGS84_A, WGS84_F

E2 = WGS84_F * (2 - WGS84_F)

RULE_SCHEMA = ("rule_id bigint, unit string, site string, point_name string, years array<int>, near_lat double, "
               "near_lon double, tolerance double, date_contains string, "
               "species_counts array<struct<sci_name:string,total_count:int>>, new_name string, new_lat double, "
               "new_lon double, new_time string, description string")


def survey(spark, rows):
    names = [f.name for f in SURVEY_SCHEMA.fields]
    full = []
    for i, r in enumerate(rows):
        base = {"record_id": f"R{i:05d}", "unit": "U1", "site": "Site 1", "point_name": "SIT1_N1", "year": 2020}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, SURVEY_SCHEMA)


def rules(spark, rows):
    cols = [c.split()[0] for c in RULE_SCHEMA.split(", ")]
    full = [tuple({"unit": "U1", "site": "Site 1", "description": "made up", **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RULE_SCHEMA)


def test_coordinates_parse_and_round(spark):
    df = survey(spark, [{"lat": " 31.1234565 ", "lon": "34,5"}, {"lat": "NaN", "lon": "NA"}, {"lat": "", "lon": "1e5"},
                        {"lat": "-.5", "lon": "+12."}])
    got = [(r.latitude, r.longitude) for r in C.with_coordinates(df).orderBy("record_id").collect()]
    assert got == [(31.123456, None), (None, None), (None, None), (-0.5, 12.0)]


def test_visit_date_falls_back_to_season(spark):
    df = survey(spark, [{"date": "2014-05-12 00:00:00"}, {"date": "12/05/2014"}, {"date": "2014-02-30", "season": "Spring"},
                        {"date": None, "season": "spring"}, {"date": None, "season": "Autumn"}])
    got = [str(r.d) for r in df.orderBy("record_id").select(
        C.visit_date(F.col("date"), F.col("year"), F.col("season")).alias("d")).collect()]
    assert got == ["2014-05-12", "2014-05-12", "2020-04-15", "2020-06-15", "2020-10-15"]


@pytest.mark.parametrize("a,b,expected", [
    ((30.69631, 35.24548), (30.6966, 35.24557), 33.3),
    ((30.6864, 35.24804), (30.68603, 35.24735), 77.8),
    ((33.03602, 35.285693), (33.035293, 35.285754), 80.8),
    ((32.587169, 35.010542), (32.58717, 35.01054), 0.2),
])
def test_geodesic_matches_logged_spreads(spark, a, b, expected):
    d = spark.range(1).select(geo.geodesic_m(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("d")).first().d
    assert round(d, 1) == expected


def test_spread_is_the_diameter_and_picks_latest(spark):
    df = survey(spark, [
        {"lat": "32.745323", "lon": "35.069874", "year": 2021},
        {"lat": "32.74496", "lon": "35.06916", "year": 2012},
        {"lat": "32.745536", "lon": "35.069945", "year": 2017},
    ])
    s = S.point_summary(df).first()
    assert s.position_count == 3 and round(s.spread_m, 1) == 97.4 and s.point_class == "auto_corrected"
    assert (s.chosen_latitude, s.chosen_longitude, s.chosen_year) == (32.745323, 35.069874, 2021)


def test_two_positions_either_side_of_latest_are_flagged(spark):
    df = survey(spark, [{"lat": "31.0", "lon": "35.0", "year": 2020},
                        {"lat": "31.00054", "lon": "35.0", "year": 2014},
                        {"lat": "30.99946", "lon": "35.0", "year": 2012}])
    assert S.point_summary(df).first().point_class == "flagged"


@pytest.mark.parametrize("lat, lon", [(31.0, 35.0), (60.0, 170.0), (-72.0, 3500.0)])
def test_spread_equals_all_pairs_for_many_positions(spark, lat, lon):
    rows = [{"lat": f"{lat + math.sin(i) * (1 + i % 7) * 1e-4:.6f}", "lon": f"{lon + math.cos(i) * (1 + i % 7) * 2e-4:.6f}",
             "year": 2012 + i % 7} for i in range(3000)]
    df = survey(spark, rows)
    got = S.point_summary(df).first()
    pos = np.array(C.with_coordinates(df).select("latitude", "longitude").distinct().collect())
    phi, lam = np.radians(pos[:, 0]), np.radians(pos[:, 1])
    n = WGS84_A / np.sqrt(1 - E2 * np.sin(phi) ** 2)
    xyz = np.column_stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1 - E2) * np.sin(phi)])
    exact = max(np.sqrt(((xyz - p) ** 2).sum(axis=1)).max() for p in xyz)
    assert got.position_count == len(pos) and abs(got.spread_m - exact) < 1e-4


def test_far_out_longitude_is_not_a_fault_of_latitude(spark):
    got = S.point_summary(survey(spark, [{"lat": "31.0", "lon": "3500.0"}, {"lat": "31.0", "lon": "3500.00001"}])).first()
    assert got.point_class == "auto_corrected" and 0.9 < got.spread_m < 1.0


def test_flagged_point_keeps_only_unlocated_rows(spark):
    df = survey(spark, [{"subunit": None, "lat": "31.0", "lon": "35.0", "year": 2020},
                        {"subunit": None, "lat": "31.01", "lon": "35.0", "year": 2012},
                        {"subunit": None, "lat": None, "lon": "35.0", "year": 2014}])
    res = S.clean_point_positions(df)
    kept = res.rows.collect()
    assert [r.record_id for r in kept] == ["R00002"] and kept[0].point_class is None
    assert res.rows.count() + res.dropped.count() == df.count()


def test_cleaning_is_idempotent(spark, small_dir):
    from ornispark.sources.tables import read_table
    once = S.clean_point_positions(read_table(spark, small_dir, "survey_rows")).rows.drop("point_class")
    once = once.withColumns({"lat": F.col("latitude").cast("string"), "lon": F.col("longitude").cast("string")}).drop(
        "latitude", "longitude", "orig_lat", "orig_lon")
    twice = S.clean_point_positions(once).rows
    changed = twice.filter(F.col("point_class") == "auto_corrected").join(
        S.position_spread(once).filter(F.col("position_count") > 1), ["unit", "subunit", "site", "point_name"],
        "left_semi")
    assert changed.count() == 0


def test_grid_cells_are_floored(spark):
    df = survey(spark, [{"point_name": "A", "lat": "31.000099", "lon": "35.0"},
                        {"point_name": "B", "lat": "31.000101", "lon": "35.0"}])
    assert S.name_conflicts(df).count() == 0


def test_unification_takes_latest_then_first_name(spark):
    df = survey(spark, [{"point_name": "B", "lat": "31.00001", "lon": "35.00001", "year": 2021},
                        {"point_name": "A", "lat": "31.00002", "lon": "35.00002", "year": 2021},
                        {"point_name": "C", "lat": "31.00003", "lon": "35.00003", "year": 2019}])
    rows = S.unify_point_names(df).rows.orderBy("record_id").collect()
    assert {r.point_name for r in rows} == {"A"} and all(r.latitude == 31.00002 for r in rows)
    assert [r.renamed for r in rows] == [True, False, True]


def test_rules_are_simultaneous_swaps_and_chains(spark):
    df = survey(spark, [{"point_name": "P1"}, {"point_name": "P2"}, {"point_name": "P3"}])
    rs = rules(spark, [{"rule_id": 1, "point_name": "P1", "new_name": "P2"},
                       {"rule_id": 2, "point_name": "P2", "new_name": "P1"},
                       {"rule_id": 3, "point_name": "P3", "new_name": "P2"},
                       {"rule_id": 4, "point_name": "P9", "new_name": "P8"}])
    out = K.apply_rule_batch(df, rs)
    assert [r.point_name for r in out.rows.orderBy("record_id").collect()] == ["P2", "P1", "P2"]
    hits = {r.rule_id: r.hit_rows for r in out.stats.collect()}
    assert hits == {1: 1, 2: 1, 3: 1, 4: 0}
    with pytest.raises(ValueError):
        K.correction_rule_hits(df, rs, strict=True)


def test_later_rule_wins_per_column(spark):
    df = survey(spark, [{"point_name": "P1", "lat": "31.0", "lon": "35.0", "date": "2017-05-30", "sci_name": "Avis",
                         "total_count": 3}])
    rs = rules(spark, [
        {"rule_id": 5, "point_name": "P1", "new_name": "X", "new_lat": 1.0},
        {"rule_id": 7, "point_name": "P1", "new_lat": 2.0, "date_contains": "2017-05"},
        {"rule_id": 9, "point_name": "P1", "new_time": "08:00:00",
         "species_counts": [{"sci_name": "Avis", "total_count": 4}]},
    ])
    r = K.apply_rule_batch(df, rs).rows.first()
    assert (r.point_name, r.latitude, r.longitude, r.time) == ("X", 2.0, 35.0, None)


def test_delete_keeps_unknown_predicate(spark):
    df = survey(spark, [{"point_name": "TEST1"}, {"point_name": None}, {"point_name": "P"}])
    assert K.delete_rows(df, K.artifact_predicate()).count() == 2


def test_mode_donors_per_column(spark):
    df = C.with_coordinates(survey(spark, [
        {"year": 2012, "lat": "9", "lon": "9"},
        {"year": 2014, "lat": "1", "lon": "9"}, {"year": 2015, "lat": "2", "lon": "5"},
        {"year": 2017, "lat": "1", "lon": "5"},
    ]))
    r = K.impute_from_other_years(df, 2012).filter("year = 2012").first()
    assert (r.latitude, r.longitude) == (1.0, 5.0)


def test_fix_chains_compose(spark):
    taxa = spark.createDataFrame([("a1", 2024, "a"), ("b1", 2024, "b"), ("c1", 2024, "x")],
                                 "species_code string, release_year int, heb_name string")
    fixes = spark.createDataFrame([("a", "b"), ("b", "c")], "old_name string, new_name string")
    got = {r.species_code: r.heb_name for r in TX.correct_by_lookup(taxa, "heb_name", fixes).collect()}
    assert got == {"a1": "c", "b1": "c", "c1": "x"}


def test_campaign_spans_years(spark):
    df = survey(spark, [{"campaign": "T2", "year": 2015}, {"campaign": "T2", "year": 2017}, {"campaign": "t2"}])
    got = {(r.campaign_code, r.start_year, r.end_year) for r in M.extract_campaigns(df).collect()}
    assert got == {("T2", 2015, 2017), ("t2", 2020, 2020)}


def test_observations_keep_units_apart_and_reject_unknown(spark):
    taxa = spark.createDataFrame([("avi", "Avis", 2024)], "species_code string, scientific_name string, release_year int")
    df = survey(spark, [{"unit": "U1", "sci_name": "Avis"}, {"unit": "U2", "sci_name": "Avis"},
                        {"unit": "U1", "sci_name": "Nova"}, {"unit": "U1", "sci_name": None}])
    assert M.extract_observations(df, taxa).count() == 2
    assert M.rejected_observations(df, taxa).count() == 1
    assert M.extract_events(df).count() == 2


def test_diff_counts_pairs(spark):
    left = survey(spark, [{"record_id": "X"}, {"record_id": "X"}, {"record_id": "Y"}])
    right = survey(spark, [{"record_id": "X"}] * 3)
    got = {r.side: r.row_count for r in A.diff_datasets(left, right).collect()}
    assert got == {"both": 6, "left_only": 1, "right_only": 0}


def test_unique_keys_with_null_never_conflict(spark):
    df = spark.createDataFrame([("U", None, "Avis"), ("U", None, "Avis")], "unit string, subunit string, sci_name string")
    assert Q.check_unique({"breeding_sheet": (df, ["unit", "subunit", "sci_name"])}).count() == 0


def test_invasiveness_is_null_when_alien_missing(spark):
    df = spark.createDataFrame([("a", None, 1, 1, 0, 2.0, "r")],
                               "species_code string, alien_invasive int, native_invasive int, synanthrope int, "
                               "breeding_il int, mass_g double, reference string")
    r = TR.scalar_traits(df).first()
    assert r.invasiveness is None and r.synanthrope is True and r.breeding_il is False


def test_presence_tokens(spark):
    df = spark.createDataFrame([("a", "Resident, vagrant,, resident , unknown")], "species_code string, presence_il string")
    got = sorted(r.presence_il for r in TR.explode_presence(df).collect())
    assert got == ["resident", "vagrant"]


def test_point_name_rule(spark):
    df = survey(spark, [{"site": "Abcde 123", "point_name": "ABC123_N2", "agriculture": "Near"},
                        {"site": "Abcde 123", "point_name": "ABC123_F2", "agriculture": "Near"},
                        {"site": "Abcde 123", "point_name": "ABC123_N4", "agriculture": "Near"},
                        {"site": "Abcde 123", "point_name": "ABC123_N2 ", "agriculture": "Near"}])
    assert sorted(r.point_name for r in Q.check_point_names(df).collect()) == ["ABC123_F2", "ABC123_N2 ", "ABC123_N4"]


def test_nearest_can_be_own_other_position(spark):
    df = survey(spark, [{"point_name": "P", "lat": "31.0", "lon": "35.0", "year": 2020},
                        {"point_name": "P", "lat": "31.01", "lon": "35.0", "year": 2012},
                        {"point_name": "Q", "lat": "31.5", "lon": "35.0", "year": 2012}])
    got = {(r.latitude, r.nearest_point_name, r.nearest_latitude) for r in S.nearest_points(df).collect()}
    assert got == {(31.0, "P", 31.01), (31.01, "P", 31.0)}


def test_split_moved_points_skips_used_names(spark):
    df = survey(spark, [{"point_name": "P", "lat": "31.0", "lon": "35.0", "year": 2021},
                        {"point_name": "P", "lat": "31.01", "lon": "35.0", "year": 2017},
                        {"point_name": "P", "lat": "31.02", "lon": "35.0", "year": 2014},
                        {"point_name": "P_a", "lat": "32.0", "lon": "35.0", "year": 2014}])
    got = {(r.point_name, r.latitude): r.new_point_name for r in S.split_moved_points(df).collect()}
    assert got[("P", 31.0)] == "P" and got[("P", 31.01)] == "P_b" and got[("P", 31.02)] == "P_c"


def test_radius_names_take_one_hop(spark):
    df = survey(spark, [{"point_name": "A", "lat": "31.0", "lon": "35.0", "year": 2012},
                        {"point_name": "B", "lat": "31.0006", "lon": "35.0", "year": 2015},
                        {"point_name": "C", "lat": "31.0012", "lon": "35.0", "year": 2021}])
    got = {r.point_name: r.new_point_name for r in S.unify_names_within_radius(df).collect()}
    assert got == {"A": "B", "B": "C", "C": "C"}
    clusters = {r.point_name: (r.cluster_size, r.cluster_first) for r in S.point_proximity_clusters(df).collect()}
    assert clusters == {"A": (3, "A"), "B": (3, "A"), "C": (3, "A")}


def test_clusters_equal_chains_of_close_pairs(spark):
    pick = np.random.default_rng(5)
    dense = [(31.0 + a, 35.0 + b) for a, b in pick.uniform(0, 2e-3, (250, 2))]
    chain = [(32.0 + i * 8.5e-4, 35.0) for i in range(60)]
    sparse = [(33.0 + a, 35.0 + b) for a, b in pick.uniform(0, 1.5e-2, (250, 2))]
    places = [(round(a, 6), round(b, 6)) for a, b in [*dense, *chain, *sparse, (95.0, 35.0), (95.0, 35.0)]]
    df = survey(spark, [{"point_name": f"P{i:03d}", "lat": str(a), "lon": str(b)} for i, (a, b) in enumerate(places)])
    lat, lon = np.radians(np.array(places)).T
    n = WGS84_A / np.sqrt(1 - E2 * np.sin(lat) ** 2)
    xyz = np.stack([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - E2) * np.sin(lat)], axis=1)
    near = np.linalg.norm(xyz[:, None] - xyz[None], axis=2) <= 100.0
    near[-2:] = near[:, -2:] = False
    label = np.arange(len(places))
    while True:
        least = np.minimum(label, np.where(near, label[None], len(places)).min(axis=1))
        if (least == label).all():
            break
        label = least
    expected = {f"P{i:03d}": (int((label == own).sum()), f"P{own:03d}") for i, own in enumerate(label)}
    assert {r.point_name: (r.cluster_size, r.cluster_first) for r in S.point_proximity_clusters(df).collect()} == expected


def test_white_space_of_any_kind_is_trimmed(spark):
    df = survey(spark, [{"lat": "\t31.5 ", "lon": "35.0\n", "notes": "\t"}])
    assert C.with_coordinates(df).select("latitude", "longitude").collect() == [(31.5, 35.0)]
    assert [r.column_name for r in Q.check_missing_text(df).collect()] == ["notes"]


def test_repaired_positions_reach_the_cleaned_file(spark):
    df = survey(spark, [{"lat": "31.0", "lon": "35.0", "year": 2020}])
    run = clean_survey(df, rules(spark, [{"rule_id": 1, "point_name": "SIT1_N1", "new_lat": 32.5, "new_lon": 35.5}]))
    assert run.rows.select("latitude", "longitude").collect() == [(32.5, 35.5)]


def test_suffix_letters_never_repeat(spark):
    names = [r[0] for r in spark.range(20000).select(S._letters(F.col("id").cast("int"))).collect()]
    assert len(set(names)) == 20000 and [names[i] for i in (0, 25, 26, 701, 702)] == ["a", "z", "aa", "zz", "aaa"]


def test_half_a_position_is_none(spark):
    df = survey(spark, [{"lat": "unknown", "lon": "35.0"}])
    assert M.extract_points(df).select("latitude", "longitude").collect() == [(None, None)]


def test_points_beyond_the_poles_keep_their_name(spark):
    df = survey(spark, [{"point_name": "A", "lat": "95.0", "lon": "35.0"}, {"point_name": "B", "lat": "31.0", "lon": "35.0"}])
    assert {r.point_name: r.new_point_name for r in S.unify_names_within_radius(df).collect()} == {"A": "A", "B": "B"}


def _linked_tables(spark):
    return {"unit": spark.createDataFrame([(1,), (2,)], "unit_id int"),
            "site": spark.createDataFrame([(10, 1, None), (11, 2, 10), (12, 2, 11), (13, 2, None)],
                                          "site_id int, unit_id int, moved_from int"),
            "note": spark.createDataFrame([(100, 12), (101, 13)], "note_id int, site_id int")}


KEYS = {"unit": "unit_id", "site": "site_id", "note": "note_id"}


@pytest.mark.parametrize("action, notes", [(R.CASCADE, {(101, 13)}), (R.SET_NULL, {(100, None), (101, 13)})])
def test_delete_follows_references_of_any_depth(spark, action, notes):
    tables = _linked_tables(spark)
    refs = [R.Reference("site", "unit_id", "unit", "unit_id", R.CASCADE),
            R.Reference("site", "moved_from", "site", "site_id", R.CASCADE),
            R.Reference("note", "site_id", "site", "site_id", action)]
    left = R.delete_with_references(tables, KEYS, refs, "unit", tables["unit"].filter("unit_id = 1")).tables
    assert [r.unit_id for r in left["unit"].collect()] == [2]
    assert [r.site_id for r in left["site"].collect()] == [13]
    assert {tuple(r) for r in left["note"].select("note_id", "site_id").collect()} == notes


def test_restricted_delete_changes_nothing_and_names_the_blockers(spark):
    tables = _linked_tables(spark)
    refs = [R.Reference("site", "unit_id", "unit", "unit_id", R.CASCADE),
            R.Reference("note", "site_id", "site", "site_id", R.RESTRICT)]
    result = R.delete_with_references(tables, KEYS, refs, "unit", tables["unit"].filter("unit_id = 2"))
    assert result.tables["site"].count() == 4
    assert {r.value for r in result.blockers.collect()} == {"12", "13"}
