"""Whole jobs: streams, loads, files, approximate reports, the breeding model, and plan shape."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ornispark.operators import monitoring as M
from ornispark import jobs
from ornispark.operators import modeling as MD
from ornispark.plans import loading as LD
from ornispark.schema import MONITORING_TABLES, SURVEY_COLUMNS, SURVEY_SCHEMA
from ornispark.sources import csv as CSV
from ornispark.sources import model_store as store
from ornispark.sources.tables import new_work_dir, read_table


def _scratch(spark, name):
    return new_work_dir(spark, f"test-{name}")


def test_load_resumes_after_a_stop(spark, small_dir):
    s, t, b = (read_table(spark, small_dir, n) for n in ("survey_rows", "taxonomy_releases", "breeding_sheet"))
    once = {r.table_name: r.row_count for r in
            LD.load_monitoring_model(spark, s, t, b, _scratch(spark, "model")).collect()}
    root = _scratch(spark, "model-resumed")
    LD.load_monitoring_model(spark, s, t, b, root, tables=MONITORING_TABLES[:4])
    s.limit(5).write.parquet(os.path.join(root, "_staging", "monitoring_campaign-stopped"))
    resumed = {r.table_name: r.row_count for r in LD.load_monitoring_model(spark, s, t, b, root).collect()}
    assert resumed == once


def test_yearly_upserts_equal_one_load(spark, small_dir):
    s, t, b = (read_table(spark, small_dir, n) for n in ("survey_rows", "taxonomy_releases", "breeding_sheet"))
    full = _scratch(spark, "full")
    LD.load_monitoring_model(spark, s, t, b, full)
    inc = _scratch(spark, "inc")
    LD.upsert_yearly_batches(spark, s, t, b, inc)
    LD.upsert_batch(spark, s.filter("year = 2012"), t, b, inc, "2012")
    for name in ["monitoring_point", "monitoring_event", "species_observation", "monitoring_campaign"]:
        a = store.read_table(spark, full, name)
        c = store.read_table(spark, inc, name).select(*a.columns)
        assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0, name


def test_clear_keeps_schema_and_reports(spark, small_dir):
    out = {r.table_name: (r.rows_removed, r.rows_left) for r in jobs.clear_monitoring_tables(spark, small_dir).collect()}
    assert all(left == 0 for _, left in out.values()) and out["species_observation"][0] > 0


def test_csv_round_trip_with_odd_text(spark):
    # Made-up survey rows with Hebrew text, quoted commas, line breaks and null tokens.
    names = [f.name for f in SURVEY_SCHEMA.fields]
    row = {n: None for n in names}
    row.update({"record_id": "R1", "unit": "יחידה", "site": 'Site "1", north', "notes": "line one\nline two",
                "comment_weather": "NA", "year": 2020, "rad_0_20": 3})
    blank = dict(row, record_id="R2", notes="", unit="U")
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in (row, blank)], SURVEY_SCHEMA)
    path = _scratch(spark, "csv")
    CSV.write_csv(df, path, [c for c, _ in SURVEY_COLUMNS])
    back = {r.record_id: r for r in CSV.read_csv_as_text(spark, path, names).collect()}
    assert back["R1"].unit == "יחידה" and back["R1"].site == 'Site "1", north'
    assert back["R1"].notes == "line one\nline two" and back["R1"].rad_0_20 == "3"
    assert back["R2"].notes is None
    good, bad = CSV.read_csv(spark, path)
    typed = {r.record_id: r for r in good.collect()}
    assert typed["R1"].comment_weather is None and typed["R1"].year == 2020 and bad.count() == 0


def test_csv_header_written_when_empty(spark):
    df = spark.createDataFrame([], SURVEY_SCHEMA)
    path = _scratch(spark, "csv-empty")
    CSV.write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert text.startswith("record_id,unit,")


def test_csv_rejects_keep_line_text(spark):
    path = _scratch(spark, "csv-bad")
    os.makedirs(path)
    header = ",".join(f.name for f in SURVEY_SCHEMA.fields)
    values = ["R9", "U", "", "S", "P", "T1", "Spring", "twenty"] + [""] * (len(SURVEY_SCHEMA.fields) - 8)
    with open(os.path.join(path, "bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿" + header + "\n" + ",".join(values) + "\n")
    good, bad = CSV.read_csv(spark, path)
    assert good.count() == 0 and bad.first().line == ",".join(values)


def test_csv_lines_of_the_wrong_length_are_rejected(spark):
    path = _scratch(spark, "csv-length")
    os.makedirs(path)
    size = len(SURVEY_SCHEMA.fields)
    lines = [",".join([name] + [""] * (fields - 1)) for name, fields in [("R1", size), ("R2", size - 3), ("R3", size + 1)]]
    with open(os.path.join(path, "lines.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([",".join(f.name for f in SURVEY_SCHEMA.fields), *lines]) + "\n")
    rows = CSV.ingest_csv(spark, path, os.path.join(path, "out"))
    assert [r.record_id for r in rows.collect()] == ["R1"]
    rejected = store.read_table(spark, os.path.join(path, "out"), "rejected_lines")
    assert {r.line for r in rejected.collect()} == set(lines[1:])


def test_csv_in_a_hebrew_code_page(spark):
    path = _scratch(spark, "csv-hebrew")
    os.makedirs(path)
    with open(os.path.join(path, "names.csv"), "w", encoding="windows-1255") as fh:
        fh.write("code,heb_name\nhoopoe,דוכיפת\n")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        good, bad = CSV.read_csv(spark, path, StructType.fromDDL("code string, heb_name string"), "windows-1255")
        assert good.first().heb_name == "דוכיפת" and bad.isEmpty()
    finally:
        spark.conf.unset("spark.sql.legacy.javaCharsets")


def test_table_survives_a_stop_while_it_is_replaced(spark):
    root = _scratch(spark, "replace")
    store.write_table(spark, spark.range(3), root, "t")
    store.replace_table(spark, spark.range(5), root, "t")
    assert store.read_table(spark, root, "t").count() == 5
    fs, final = store._fs(spark, store.table_path(root, "t"))
    _, aside = store._fs(spark, f"{root}/_retired/t/until-{'9' * 20}")
    fs.rename(final, aside)  # as a writer leaves it that stops before the new content is in place
    assert store.table_complete(spark, root, "t") and store.read_table(spark, root, "t").count() == 5


def test_approximate_richness_within_five_percent(spark, small_dir):
    got = {(r.unit, r.year): r.species_estimate for r in jobs.approx_species_richness(spark, small_dir).collect()}
    exact = {(r.unit, r.year): r.species_count for r in jobs.survey_effort(spark, small_dir).select(
        "unit", "year").join(jobs.species_counts_by_unit_year(spark, small_dir).groupBy("unit", "year").agg(
            F.count("*").alias("species_count")), ["unit", "year"]).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_dir):
    got = {r.species_code: r for r in jobs.approx_count_quantiles(spark, small_dir).collect()}
    survey = read_table(spark, small_dir, "survey_rows").dropDuplicates(["record_id"])
    counts = jobs.species_counts_by_unit_year(spark, small_dir)
    assert counts.count() > 0
    from ornispark.functions import columns as C
    from ornispark.operators.taxonomy import resolve_species
    rows = resolve_species(survey, read_table(spark, small_dir, "taxonomy_releases")).select(
        "species_code", C.individuals().alias("v")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.species_code, []).append(r.v)
    for code, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[code].records == n
        for q, value in ((0.5, got[code].p50), (0.9, got[code].p90)):
            lo, hi = vals.index(value), n - 1 - vals[::-1].index(value)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + 1 + tol


def test_breeding_model_beats_chance(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    model = MD.predict_breeding_status(read_table(spark, d, "survey_rows"), read_table(spark, d, "breeding_sheet"),
                                       read_table(spark, d, "taxonomy_releases"))
    assert model.held_out_auc >= 0.6
    probs = model.scores.agg(F.min("breeding_probability"), F.max("breeding_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


PLANNED = ["counts_by_habitat", "classify_points", "apply_rule_batch", "unify_names_within_radius", "extract_events",
           "species_year_change", "taxon_trait_view", "check_missed_visits", "name_audit", "survey_effort"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.classify_points(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.classify_points(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_point_ids_are_stable_and_distinct(spark, small_dir):
    a = jobs.assign_ids(spark, small_dir)
    assert a.select("point_id").distinct().count() == a.count()
    assert all(len(r.point_id) == 36 and r.point_id == r.point_id.lower() for r in a.collect())
    df = spark.createDataFrame([("U", None, "S", "P"), ("U", "", "S", "P")],
                               "unit string, subunit string, site string, point_name string")
    from ornispark.functions.ids import stable_id
    ids = [r.i for r in df.select(stable_id("monitoring_point", "unit", "subunit", "site", "point_name").alias("i"))
           .collect()]
    assert ids[0] != ids[1]
    assert uuid.UUID(ids[0])


def test_late_rows_of_a_loaded_year_are_added(spark, small_dir):
    s, t, b = (read_table(spark, small_dir, n) for n in ("survey_rows", "taxonomy_releases", "breeding_sheet"))
    s = s.filter("year = 2020")
    root, late = _scratch(spark, "late"), "crc32(encode(record_id, 'utf-8')) % 4 = 0"
    for part in (s.filter(f"not {late}"), s.filter(late), s.filter(late)):
        LD.upsert_batch(spark, part, t, b, root, "2020")
    expected = M.extract_units(s).select("unit_id")
    loaded = store.read_table(spark, root, "monitoring_unit").select("unit_id")
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    records = store.read_table(spark, root, "species_observation")
    assert records.count() == records.select("observation_id").distinct().count() > 0
