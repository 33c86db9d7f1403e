"""What jobs write beside their results: counts, rejects, logs and review lists."""

import os

import pytest
from pyspark.sql import functions as F

from ornispark import jobs
from ornispark.operators import taxonomy
from ornispark.plans import loading
from ornispark.plans.cleaning import FlaggedPointsFound
from ornispark.sources import model_store as store
from tests.test_semantics import survey


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "run")


def value(spark, root, name):
    return store.read_table(spark, root, name).first()[0]


def test_repair_jobs_write_their_counts(spark, odd_dir, root):
    rows = spark.read.parquet(os.path.join(odd_dir, "survey_rows.parquet"))
    left = jobs.delete_artifact_rows(spark, odd_dir, root).count()
    assert value(spark, root, "rows_deleted") == rows.count() - left > 0
    jobs.harsh_weather_update(spark, odd_dir, root)
    assert value(spark, root, "rows_changed") == rows.filter("disturbances = 'harsh_weather'").count() > 0
    total = jobs.replace_spelling(spark, odd_dir, root).agg(F.sum("changed_cells")).first()[0]
    assert store.read_table(spark, root, "changed_cells").agg(F.sum("changed_cells")).first()[0] == total > 0
    jobs.name_audit(spark, odd_dir, root)
    assert value(spark, root, "totals") == jobs.name_conflicts(spark, odd_dir).count() > 0


def test_strict_rules_and_flagged_points_stop_the_job(spark, odd_dir, root):
    with pytest.raises(ValueError, match="matched no row"):
        jobs.apply_rule_batch(spark, odd_dir, root, strict=True)
    assert store.read_table(spark, root, "rule_hits").filter("hit_rows = 0").count() > 0
    with pytest.raises(FlaggedPointsFound):
        jobs.clean_point_positions(spark, odd_dir, fail_on_flagged=True)


def test_taxonomy_and_trait_jobs_write_rejects_and_logs(spark, odd_dir, root):
    rows = spark.read.parquet(os.path.join(odd_dir, "survey_rows.parquet"))
    found = jobs.extract_observations(spark, odd_dir, root).count()
    assert found + store.read_table(spark, root, "rejected_observation").count() == rows.filter("sci_name IS NOT NULL").count()
    orphans = jobs.remove_orphan_entities(spark, odd_dir, root).count()
    assert value(spark, root, "entities_deleted") == orphans > 0
    matched = jobs.match_traits(spark, odd_dir, root)
    assert matched.count() > 0 and store.read_table(spark, root, "unmatched_trait_row").count() > 0
    unknown = jobs.reject_unknown_values(spark, odd_dir, root)
    assert unknown.count() > 0 and store.read_table(spark, root, "trait_link").count() == jobs.load_species_traits(spark, odd_dir).count()
    summary = {r["table_name"]: r for r in jobs.trait_load_summary(spark, odd_dir).collect()}
    assert len(summary) == 11 and sum(r["unknown_values"] or 0 for r in summary.values()) == unknown.agg(F.sum("species_count")).first()[0]
    changes = jobs.taxonomy_changes(spark, odd_dir, root)
    assert store.read_table(spark, root, "change_log").filter("from_version_id IS NULL AND to_version_id IS NULL").isEmpty() and changes.count() > 0


def test_points_that_share_a_position_are_set_aside_with_all_rows(spark, root):
    # P1 and P2 share a position, P3 has none, P4 is alone; made up for the test
    rows = [{"point_name": "P1", "lat": "31.5", "lon": "35.5", "sci_name": "Avis"}, {"point_name": "P1"}, {"point_name": "P2", "lat": "31.5", "lon": "35.5"},
            {"point_name": "P3"}, {"point_name": "P4", "lat": "31.6", "lon": "35.5", "sci_name": "Avis"}, {"point_name": "P4", "sci_name": "Other", "unit": "U1"}]
    taxa = spark.createDataFrame([("avis1", "Avis", 2024)], "species_code string, scientific_name string, release_year int")
    breeding = spark.createDataFrame([("Avis", "U1", 1), ("Avis", "U2", 1)], "sci_name string, unit string, is_breeding int")
    counts = {r["table_name"]: r["row_count"] for r in loading.load_cleaned_survey(spark, survey(spark, rows), taxa, breeding, root).collect()}
    assert (counts["review_point"], counts["review_row"], counts["monitoring_point"], counts["species_observation"]) == (3, 4, 1, 1)
    assert (counts["rejected_observation"], counts["species_breeding_relationship"]) == (1, 1)
    assert {(r["point_name"], r["reason"]) for r in store.read_table(spark, root, "review_point").collect()} == {
        ("P1", "position shared with another point"), ("P2", "position shared with another point"), ("P3", "no position")}


def test_run_report_agrees_with_the_single_steps(spark, odd_dir):
    report = {(r["stage"], r["metric"]): r["value"] for r in jobs.cleaning_run_report(spark, odd_dir).collect()}
    rows = spark.read.parquet(os.path.join(odd_dir, "survey_rows.parquet"))
    assert len(report) == 22 and None not in report.values()
    assert report["weather", "rows_changed"] == rows.filter("disturbances = 'harsh_weather'").count()
    assert report["artifacts", "rows_deleted"] == rows.filter("point_name LIKE 'TEST%'").count()
    repaired = jobs.correct_survey_rows(spark, odd_dir)
    assert report["positions", "rows_with_coordinates"] == repaired.filter("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert report["output", "rows"] == repaired.count() - report["positions", "flagged_rows"]


def test_records_move_to_a_new_release_only_along_single_links(spark):
    taxa = spark.createDataFrame([("a", "A", 2023), ("b", "B", 2023), ("c", "C", 2023), ("d", "D", 2023), ("a2", "A new", 2024), ("b1", "B one", 2024), ("b2", "B two", 2024)],
                                 "species_code string, scientific_name string, release_year int")
    links = spark.createDataFrame([("a", "a2"), ("a", "a2"), ("b", "b1"), ("b", "b2"), ("c", "gone"), ("d", "a2")], "from_code string, to_code string")
    links = links.withColumns({"from_year": F.lit(2023), "to_year": F.lit(2024)})
    rows = survey(spark, [{"sci_name": name} for name in ("A", "B", "C", "D", "A new", None)])
    found = [tuple(r)[1:] for r in taxonomy.upgrade_observation_taxonomy(rows, taxa, links).orderBy("record_id").collect()]
    assert found == [("a", "linked", "a2", "A new", ["a2"]), ("b", "split", None, None, ["b1", "b2"]), ("c", "dropped", None, None, []), ("d", "linked", "a2", "A new", ["a2"])]


def test_rejected_names_resolve_by_spelling_then_older_name_then_distance(spark):
    taxa = spark.createDataFrame([("b", "Avis alba", 2024), ("a", "Avis  alba", 2024), ("c", "Avis nigra", 2024), ("d", "Avis rubra", 2024), ("o", "Prior avis", 2023), ("p", "Prior avis", 2023), ("s", "Split avis", 2023)],
                                 "species_code string, scientific_name string, release_year int")
    links = spark.createDataFrame([("o", "c"), ("o", "gone"), ("p", "d"), ("s", "c"), ("s", "d")], "from_code string, to_code string").withColumns({"from_year": F.lit(2023), "to_year": F.lit(2024)})
    rows = survey(spark, [{"sci_name": name} for name in ("Avis alba", " avis\tALBA ", " avis\tALBA ", "prior  Avis", "Split avis", "Avis nibra", "Avis nigrä", None)])
    found = {r["sci_name"]: tuple(r)[1:] for r in taxonomy.resolve_rejected_names(rows.union(rows), taxa, links).select("sci_name", "records", "status", "species_code", "new_name", "distance", "suggestions").collect()}
    assert found.pop("Split avis")[:3] == (1, "unknown", None)
    assert found == {
        " avis\tALBA ": (2, "spelling", "a", "Avis  alba", None, None), "prior  Avis": (1, "old_name", "c", "Avis nigra", None, None),
        "Avis nigrä": (1, "unknown", None, None, 1, ["Avis nigra"]), "Avis nibra": (1, "unknown", None, None, 1, ["Avis nigra"])}


def test_corrections_that_lead_back_to_themselves_are_an_error(spark):
    fixes = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "old_name string, new_name string")
    with pytest.raises(ValueError, match="lead back"):
        taxonomy.close_fix_chains(fixes, max_rounds=6)


@pytest.fixture
def divided(spark, odd_dir, tmp_path):
    """The odd tables with the survey as a folder of several files."""
    folder = tmp_path / "divided"
    folder.mkdir()
    for name in os.listdir(odd_dir):
        if name != "survey_rows.parquet":
            (folder / name).symlink_to(os.path.join(odd_dir, name))
    spark.read.parquet(os.path.join(odd_dir, "survey_rows.parquet")).repartition(3).write.parquet(str(folder / "survey_rows.parquet"))
    return str(folder)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_daily_counts_read_a_survey_of_several_files(spark, odd_dir, divided):
    assert same_rows(jobs.stream_daily_upload_counts(spark, divided), jobs.stream_daily_upload_counts(spark, odd_dir))


def test_ingest_stream_reads_a_survey_of_several_files(spark, odd_dir, divided):
    assert same_rows(jobs.stream_survey_ingest(spark, divided), jobs.stream_survey_ingest(spark, odd_dir))


def test_visit_assembly_reads_a_survey_of_several_files(spark, odd_dir, divided):
    assert same_rows(jobs.stream_visit_assembly(spark, divided), jobs.stream_visit_assembly(spark, odd_dir))
