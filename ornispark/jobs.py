"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.

Jobs that write tables or reports write them below a fresh folder inside the
cluster's shared checkpoint folder (spark.checkpoint.dir) and return what
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.functions.ids import stable_id
from ornispark.operators import analytics as A
from ornispark.operators import corrections as K
from ornispark.operators import estimates as E
from ornispark.operators import modeling as MD
from ornispark.operators import monitoring as M
from ornispark.operators import prep as P
from ornispark.operators import quality as Q
from ornispark.operators import ranges
from ornispark.operators import references as R
from ornispark.operators import spatial as S
from ornispark.operators import taxonomy as TX
from ornispark.operators import traits as TR
from ornispark.plans import cleaning as CL
from ornispark.plans import loading as LD
from ornispark.schema import POINT_KEY, SURVEY_COLUMNS
from ornispark.sources import csv as CSV
from ornispark.sources import model_store as store
from ornispark.sources.tables import new_work_dir, read_table
from ornispark.streaming import uploads as U

POINT_COLS = POINT_KEY


def _survey(spark, d):
    return read_table(spark, d, "survey_rows")


def _taxa(spark, d):
    return read_table(spark, d, "taxonomy_releases")


def _traits(spark, d):
    return read_table(spark, d, "trait_sheet")


def _rules(spark, d):
    return read_table(spark, d, "correction_rules")


def _report(spark: SparkSession, root: str | None, job: str, **tables: DataFrame) -> None:
    """Writes what a job counted, rejected or logged, below `root` or else a fresh folder."""
    root = root or new_work_dir(spark, job)
    for name, rows in tables.items():
        store.write_table(spark, rows, root, name)


def _matched(spark, d):
    return TR.matched_traits(_traits(spark, d), _taxa(spark, d))


# ---------------------------------------------------------------- cleaning


def clean_point_positions(spark: SparkSession, d: str, fail_on_flagged: bool = False) -> DataFrame:
    """Position cleaning: writes cleaned rows (all input columns), flagged points, snap audit and summary.

    With `fail_on_flagged` the job fails after writing them if a point needs a person's decision.
    """
    root = new_work_dir(spark, "clean_point_positions")
    res = S.clean_point_positions(_survey(spark, d))
    run = CL.CleaningRun(rows=res.rows, reports={"flagged_points": res.flagged, "snap_audit": res.audit,
                                                 "cleaning_summary": res.summary})
    CL.write_cleaning_run(spark, run, root, fail_on_flagged)
    return store.read_table(spark, root, "cleaned_rows").select(
        "record_id", *POINT_COLS, "year", "orig_lat", "orig_lon", "latitude", "longitude", "point_class")


def unify_point_names(spark: SparkSession, d: str) -> DataFrame:
    """Name unification: writes unified rows, the per-cell audit and cells shared by several sites."""
    root = new_work_dir(spark, "unify_point_names")
    res = S.unify_point_names(_survey(spark, d))
    run = CL.CleaningRun(rows=res.rows, reports={"name_audit": res.audit, "cross_site_conflicts": res.cross_site})
    CL.write_cleaning_run(spark, run, root)
    return store.read_table(spark, root, "cleaned_rows").select(
        "record_id", *POINT_COLS, "latitude", "longitude", "renamed")


def correct_survey_rows(spark: SparkSession, d: str) -> DataFrame:
    return K.correct_survey_rows(_survey(spark, d), _rules(spark, d)).rows


def clean_survey_file(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "clean_survey_file")
    run = CL.clean_survey(_survey(spark, d), _rules(spark, d))
    CL.write_cleaning_run(spark, run, root)
    return store.read_table(spark, root, "cleaned_rows")


def cleaning_run_report(spark: SparkSession, d: str) -> DataFrame:
    """What each stage of a full cleaning run did; the run writes its rows and reports as well."""
    root = new_work_dir(spark, "clean_survey_file")
    CL.write_cleaning_run(spark, CL.clean_survey(_survey(spark, d), _rules(spark, d)), root)
    return store.read_table(spark, root, "run_report")


def export_survey_csv(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    cols = [c for c, _ in SURVEY_COLUMNS]
    path = new_work_dir(spark, "export_survey_csv")
    CSV.write_csv(survey, path, cols)
    return CSV.read_csv_as_text(spark, path, cols)


# ---------------------------------------------------------------- model loads


def load_monitoring_model(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "monitoring_model")
    return LD.load_monitoring_model(spark, _survey(spark, d), _taxa(spark, d),
                                    read_table(spark, d, "breeding_sheet"), root)


def load_cleaned_survey(spark: SparkSession, d: str) -> DataFrame:
    """Cleans the survey file, sets aside points that still conflict, and loads the rest into the monitoring model."""
    root = new_work_dir(spark, "cleaned_model")
    return LD.load_cleaned_survey(spark, clean_survey_file(spark, d), _taxa(spark, d), read_table(spark, d, "breeding_sheet"), root)


def upsert_yearly_batches(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "monitoring_upserts")
    return LD.upsert_yearly_batches(spark, _survey(spark, d), _taxa(spark, d),
                                    read_table(spark, d, "breeding_sheet"), root)


def clear_monitoring_tables(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "monitoring_model")
    LD.load_monitoring_model(spark, _survey(spark, d), _taxa(spark, d), read_table(spark, d, "breeding_sheet"), root)
    return LD.clear_monitoring_tables(spark, root)


def load_taxonomy_release(spark: SparkSession, d: str, year: int = TX.CURRENT_RELEASE) -> DataFrame:
    """Loads one release: writes versions, entities (without orphans), unresolved links and summary counts.

    Versions are written first; everything else is derived from the written
    versions, so the release is read and resolved once.
    """
    root = new_work_dir(spark, "taxonomy")
    taxa = _taxa(spark, d)
    loaded = TX.load_taxonomy_release(taxa, year)
    store.write_table(spark, loaded["versions"], root, "taxon_version")
    versions = store.read_table(spark, root, "taxon_version")
    entities = taxa.select("species_code").distinct().withColumn(
        "taxon_entity_id", stable_id("taxon_entity", "species_code"))
    kept = TX.remove_orphan_entities(entities, versions)
    store.write_table(spark, kept["kept"], root, "taxon_entity")
    store.write_table(spark, versions.filter(~F.col("report_as_resolved")).select(
        "species_code", "report_as", F.lit("report_as code not found in release").alias("reason")),
        root, "unresolved_report_as")
    orphans = entities.count() - store.read_table(spark, root, "taxon_entity").count()
    counts = versions.agg(F.count("*").alias("versions"), F.lit(orphans).cast("bigint").alias("orphans_deleted"),
                          F.count_if(F.col("report_as_resolved")).alias("report_as_resolved"),
                          F.count_if(~F.col("report_as_resolved")).alias("report_as_unresolved"))
    summary = counts.selectExpr(
        "stack(4, 'versions', versions, 'orphans_deleted', orphans_deleted, 'report_as_resolved', report_as_resolved, "
        "'report_as_unresolved', report_as_unresolved) as (metric, value)")
    store.write_table(spark, summary, root, "load_summary")
    return versions.select(
        "species_code", "version_year", "scientific_name", "primary_com_name", "heb_name", "order_name",
        "family_name", "category", "taxon_order", "report_as", "report_as_resolved", "is_current")


def _load_traits(spark: SparkSession, d: str) -> str:
    """Loads traits: scalar traits, nine link tables, statuses, rejects, unknown values and a summary. Returns their folder."""
    root = new_work_dir(spark, "traits")
    traits, taxa, lm = _traits(spark, d), _taxa(spark, d), read_table(spark, d, "label_map")
    matched = TR.matched_traits(traits, taxa).checkpoint()
    links = TR.trait_links(matched, lm)
    store.write_table(spark, TR.scalar_traits(matched), root, "species_traits")
    # The nine link tables are written at once, one folder per table (trait_table=<name>).
    store.write_table(spark, links.repartition("trait_table"), root, "trait_links", partition_by=["trait_table"])
    store.write_table(spark, TR.unpivot_conservation(matched), root, "taxon_conservation_status")
    store.write_table(spark, TR.rejected_traits(traits, taxa), root, "unmatched_trait_rows")
    store.write_table(spark, TR.reject_unknown_values(matched, lm), root, "unknown_trait_values")
    written = [store.read_table(spark, root, name) for name in ("species_traits", "taxon_conservation_status", "trait_links")]
    store.write_table(spark, TR.load_summary(*written, matched, lm), root, "load_summary")
    return root


def load_species_traits(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, _load_traits(spark, d), "trait_links").select("species_code", "trait_table", "value")


def trait_load_summary(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, _load_traits(spark, d), "load_summary")


def taxon_trait_view(spark: SparkSession, d: str) -> DataFrame:
    return TR.taxon_trait_view(_taxa(spark, d), _traits(spark, d), read_table(spark, d, "label_map"))


def correct_hebrew_names(spark: SparkSession, d: str) -> DataFrame:
    fixed = TX.correct_by_lookup(_taxa(spark, d), "heb_name", read_table(spark, d, "spelling_fixes"),
                                 before_col="heb_name_before")
    return fixed.select("species_code", "release_year", "heb_name_before", "heb_name")


def taxon_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return TX.taxon_snapshot(_taxa(spark, d))


def assign_ids(spark: SparkSession, d: str) -> DataFrame:
    return _survey(spark, d).select(*POINT_COLS).distinct().withColumn(
        "point_id", stable_id("monitoring_point", *POINT_COLS))


# ---------------------------------------------------------------- preparation


def map_source_columns(spark: SparkSession, d: str) -> DataFrame:
    return P.map_columns(_survey(spark, d))


def normalize_coordinates(spark: SparkSession, d: str) -> DataFrame:
    return P.normalize_coordinates(_survey(spark, d)).select("record_id", "orig_lat", "orig_lon", "latitude",
                                                              "longitude")


def split_missing_coordinates(spark: SparkSession, d: str) -> DataFrame:
    _, missing = P.split_missing_coordinates(_survey(spark, d))
    return missing.select("record_id", "lat", "lon")


def season_dates(spark: SparkSession, d: str) -> DataFrame:
    return P.season_dates(_survey(spark, d)).select("record_id", "year", "season", "season_date")


def fill_defaults(spark: SparkSession, d: str) -> DataFrame:
    return P.fill_defaults(_survey(spark, d)).select("record_id", "radius_0_20", "radius_20_100", "radius_100_250",
                                                      "radius_over_250")


def count_under_250(spark: SparkSession, d: str) -> DataFrame:
    return P.add_count_under_250(_survey(spark, d)).select("record_id", "count_under_250")


def recode_flags(spark: SparkSession, d: str) -> DataFrame:
    return P.recode_flags(_survey(spark, d)).select("record_id", "first_five_mins", "is_interacting", "is_pilot")


def dedupe_survey_rows(spark: SparkSession, d: str) -> DataFrame:
    """Writes the survey with one row per record id and a count of rows removed."""
    root = new_work_dir(spark, "dedupe")
    survey = _survey(spark, d)
    store.write_table(spark, P.dedupe_rows(survey), root, "survey_rows")
    out = store.read_table(spark, root, "survey_rows")
    removed = survey.count() - out.count()
    store.write_table(spark, spark.createDataFrame([(removed,)], "rows_removed bigint"), root, "dedupe_report")
    return out


# ---------------------------------------------------------------- corrections


def harsh_weather_update(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes how many rows changed."""
    survey = _survey(spark, d)
    _report(spark, root, "harsh_weather", rows_changed=survey.agg(K.harsh_weather_hits(survey).alias("rows_changed")))
    return K.harsh_weather_update(survey).select("record_id", "disturbances", "comment_disturbances",
                                                             "comment_weather", "weather_desc")


def replace_spelling(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes how many cells changed in each column."""
    survey, columns = _survey(spark, d), ["unit", "site", "point_name"]
    changed = survey.agg(*[F.count_if(F.col(c).contains("h ")).alias(c) for c in columns]).unpivot([], columns, "column_name", "changed_cells")
    _report(spark, root, "spelling", changed_cells=changed)
    return K.replace_spelling(survey, columns, "h ", " ").select(
        "record_id", "unit", "site", "point_name", "changed_cells")


def delete_artifact_rows(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes how many rows were deleted."""
    survey = _survey(spark, d)
    _report(spark, root, "artifacts", rows_deleted=survey.agg(F.count_if(K.artifact_predicate()).alias("rows_deleted")))
    return K.delete_rows(survey, K.artifact_predicate()).select("record_id", "point_name")


def apply_rule_batch(spark: SparkSession, d: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Writes each rule's hits; in strict mode a rule that matches nothing is an error."""
    done = K.apply_rule_batch(_survey(spark, d), _rules(spark, d))
    root = root or new_work_dir(spark, "rule_batch")
    _report(spark, root, "rule_batch", rule_hits=done.stats)
    if strict:
        K.check_rule_hits(store.read_table(spark, root, "rule_hits"))
    return done.rows.select(
        "record_id", "point_name", "latitude", "longitude", "time")


def rename_near_position(spark: SparkSession, d: str) -> DataFrame:
    return K.rename_near_position(_survey(spark, d), _rules(spark, d)).select("record_id", "point_name")


def impute_from_other_years(spark: SparkSession, d: str) -> DataFrame:
    rows = C.with_coordinates(_survey(spark, d))
    return K.impute_from_other_years(rows, 2012).select("record_id", "year", "latitude", "longitude")


def impute_from_siblings(spark: SparkSession, d: str) -> DataFrame:
    rows = C.with_coordinates(_survey(spark, d))
    return K.impute_from_siblings(rows, F.col("latitude").isNull() | F.col("longitude").isNull(),
                                  [*POINT_COLS, "year"]).select("record_id", "latitude", "longitude")


def correction_rule_hits(spark: SparkSession, d: str) -> DataFrame:
    return K.correction_rule_hits(_survey(spark, d), _rules(spark, d))


# ---------------------------------------------------------------- spatial


def position_history(spark: SparkSession, d: str) -> DataFrame:
    return S.position_history(_survey(spark, d)).select(*POINT_COLS, "latitude", "longitude", "years", "years_text")


def position_spread(spark: SparkSession, d: str) -> DataFrame:
    return S.position_spread(_survey(spark, d))


def classify_points(spark: SparkSession, d: str) -> DataFrame:
    return S.classify_points(_survey(spark, d))


def snap_to_latest(spark: SparkSession, d: str) -> DataFrame:
    return S.snap_to_latest(_survey(spark, d))


def flagged_points(spark: SparkSession, d: str) -> DataFrame:
    return S.flagged_points(_survey(spark, d))


def nearest_points(spark: SparkSession, d: str) -> DataFrame:
    return S.nearest_points(_survey(spark, d))


def snap_audit(spark: SparkSession, d: str) -> DataFrame:
    return S.snap_audit(_survey(spark, d))


def cleaning_summary(spark: SparkSession, d: str) -> DataFrame:
    return S.cleaning_summary(_survey(spark, d))


def name_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return S.name_conflicts(_survey(spark, d))


def name_audit(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the audit and its totals: conflict cells and renamed rows."""
    root = root or new_work_dir(spark, "name_audit")
    _report(spark, root, "name_audit", name_audit=S.name_audit(_survey(spark, d)))
    audit = store.read_table(spark, root, "name_audit")
    _report(spark, root, "name_audit", totals=audit.agg(F.count("*").alias("cells"), F.coalesce(F.sum("rows_renamed"), F.lit(0)).alias("rows_renamed")))
    return audit


def cross_site_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return S.cross_site_conflicts(_survey(spark, d))


def split_moved_points(spark: SparkSession, d: str) -> DataFrame:
    return S.split_moved_points(_survey(spark, d))


def unify_names_within_radius(spark: SparkSession, d: str) -> DataFrame:
    return S.unify_names_within_radius(_survey(spark, d))


def point_proximity_clusters(spark: SparkSession, d: str) -> DataFrame:
    return S.point_proximity_clusters(_survey(spark, d))


# ---------------------------------------------------------------- normalization


def extract_units(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_units(_survey(spark, d)).select("unit_name")


def extract_subunits(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_subunits(_survey(spark, d)).select("unit_name", "subunit_name")


def extract_sites(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_sites(_survey(spark, d)).select("unit_name", "subunit_name", "site_name")


def extract_points(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_points(_survey(spark, d)).select(
        *POINT_COLS, "latitude", "longitude", "habitat_type", "agriculture", "settlements", "dunes", "land_use")


def extract_campaigns(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_campaigns(_survey(spark, d)).select("campaign_code", "start_year", "end_year")


def extract_events(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_events(_survey(spark, d)).select(
        "campaign_code", *POINT_COLS, "event_date", "start_time", "weather_code", "temperature", "wind", "clouds",
        "precipitation", "disturbances", "monitors_name", "is_pilot")


def extract_observations(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the rows whose species isn't known to a reject table."""
    _report(spark, root, "observations", rejected_observation=M.rejected_observations(_survey(spark, d), _taxa(spark, d)))
    return M.extract_observations(_survey(spark, d), _taxa(spark, d)).select(
        "record_id", "campaign_code", *POINT_COLS, "event_date", "species_code", "first_five_mins", "radius_0_20",
        "radius_20_100", "radius_100_250", "radius_over_250", "count_under_250", "is_interacting", "notes")


def extract_breeding(spark: SparkSession, d: str) -> DataFrame:
    return M.extract_breeding(read_table(spark, d, "breeding_sheet"), _taxa(spark, d)).select(
        "unit_name", "species_code", "is_breeding")


# ---------------------------------------------------------------- taxonomy and traits


def resolve_report_as(spark: SparkSession, d: str) -> DataFrame:
    return TX.resolve_report_as(_taxa(spark, d))


def unresolved_report_as(spark: SparkSession, d: str) -> DataFrame:
    return TX.unresolved_report_as(_taxa(spark, d)).select("release_year", "species_code", "report_as", "reason")


def remove_orphan_entities(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the entities without the orphans, and how many were deleted; returns the orphans."""
    taxa = _taxa(spark, d)
    parts = TX.remove_orphan_entities(taxa.select("species_code").distinct(), TX.release(taxa, TX.CURRENT_RELEASE))
    _report(spark, root, "orphans", taxon_entity=parts["kept"], entities_deleted=parts["orphans"].agg(F.count("*").alias("entities_deleted")))
    return parts["orphans"]


def subset_taxonomy(spark: SparkSession, d: str) -> DataFrame:
    return TR.subset_taxonomy(_taxa(spark, d), _traits(spark, d))


def unmatched_traits(spark: SparkSession, d: str) -> DataFrame:
    return TR.unmatched_traits(_traits(spark, d), _taxa(spark, d))


def match_traits(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the trait rows that match no taxon."""
    _report(spark, root, "match_traits", unmatched_trait_row=TR.rejected_traits(_traits(spark, d), _taxa(spark, d)))
    return TR.match_traits(_traits(spark, d), _taxa(spark, d))


def scalar_traits(spark: SparkSession, d: str) -> DataFrame:
    return TR.scalar_traits(_matched(spark, d))


def explode_presence(spark: SparkSession, d: str) -> DataFrame:
    return TR.explode_presence(_matched(spark, d))


def unpivot_traits(spark: SparkSession, d: str) -> DataFrame:
    return TR.unpivot_traits(_matched(spark, d))


def normalize_labels(spark: SparkSession, d: str) -> DataFrame:
    return TR.normalize_labels(_traits(spark, d), read_table(spark, d, "label_map"))


def reject_unknown_values(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the valid links and the log of refused values; returns the log."""
    root, matched, labels = root or new_work_dir(spark, "trait_values"), _matched(spark, d), read_table(spark, d, "label_map")
    _report(spark, root, "trait_values", trait_link=TR.trait_links(matched, labels), unknown_value=TR.reject_unknown_values(matched, labels))
    return store.read_table(spark, root, "unknown_value")


def unpivot_conservation(spark: SparkSession, d: str) -> DataFrame:
    return TR.unpivot_conservation(_matched(spark, d))


def attach_interaction(spark: SparkSession, d: str) -> DataFrame:
    return TR.attach_interaction(_matched(spark, d), read_table(spark, d, "interaction_sheet"))


def taxonomy_changes(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Writes the change log with the version ids on both sides."""
    root = root or new_work_dir(spark, "taxonomy_changes")
    _report(spark, root, "taxonomy_changes", change_log=TX.change_log(TX.taxonomy_changes(_taxa(spark, d), read_table(spark, d, "release_crosswalk"))))
    return store.read_table(spark, root, "change_log").select("from_code", "to_code", "change_type")


def upgrade_observation_taxonomy(spark: SparkSession, d: str) -> DataFrame:
    """Moves records from the 2023 names to the 2024 release; writes those that a person must decide to a review list."""
    root = new_work_dir(spark, "taxonomy_upgrade")
    upgraded = TX.upgrade_observation_taxonomy(_survey(spark, d), _taxa(spark, d), read_table(spark, d, "release_crosswalk"))
    store.write_table(spark, upgraded, root, "upgraded_record")
    written = store.read_table(spark, root, "upgraded_record")
    store.write_table(spark, written.filter(F.col("outcome") != "linked").select("record_id", "old_code", "outcome", "successors"), root, "review_record")
    return written.drop("successors")


def resolve_rejected_names(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """The current species behind each rejected name, or the closest names; writes the resolved ones as a correction table."""
    root = root or new_work_dir(spark, "rejected_names")
    store.write_table(spark, TX.resolve_rejected_names(_survey(spark, d), _taxa(spark, d), read_table(spark, d, "release_crosswalk")), root, "rejected_name")
    written = store.read_table(spark, root, "rejected_name")
    corrections = written.filter(F.col("status") != "unknown").select(F.col("sci_name").alias("old_name"), "new_name", "species_code")
    store.write_table(spark, corrections, root, "name_correction")
    return written.drop("new_name")


def taxon_lineage(spark: SparkSession, d: str) -> DataFrame:
    return TX.taxon_lineage(read_table(spark, d, "release_crosswalk"))


# ---------------------------------------------------------------- analytical queries


def site_observations(spark: SparkSession, d: str) -> DataFrame:
    survey = _survey(spark, d)
    site = survey.agg(F.min_by("site", "record_id")).scalar()
    return A.site_observations(survey, _taxa(spark, d), site)


def unit_breeding_species(spark: SparkSession, d: str) -> DataFrame:
    breeding = read_table(spark, d, "breeding_sheet")
    unit = breeding.agg(F.min("unit")).scalar()
    return A.unit_breeding_species(breeding, _taxa(spark, d), unit)


def counts_by_habitat(spark: SparkSession, d: str) -> DataFrame:
    return A.counts_by_habitat(_survey(spark, d), _taxa(spark, d))


def first_five_minutes(spark: SparkSession, d: str) -> DataFrame:
    return A.first_five_minutes(_survey(spark, d), _taxa(spark, d))


def weather_stats(spark: SparkSession, d: str) -> DataFrame:
    return A.weather_stats(_survey(spark, d))


def survey_effort(spark: SparkSession, d: str) -> DataFrame:
    return A.survey_effort(_survey(spark, d))


def species_counts_by_unit_year(spark: SparkSession, d: str) -> DataFrame:
    return A.species_counts_by_unit_year(_survey(spark, d), _taxa(spark, d))


def species_detection_rate(spark: SparkSession, d: str) -> DataFrame:
    return A.species_detection_rate(_survey(spark, d), _taxa(spark, d))


def habitat_species_richness(spark: SparkSession, d: str) -> DataFrame:
    return A.habitat_species_richness(_survey(spark, d), _taxa(spark, d))


def top_species_per_habitat(spark: SparkSession, d: str) -> DataFrame:
    return A.top_species_per_habitat(_survey(spark, d), _taxa(spark, d))


def species_year_change(spark: SparkSession, d: str) -> DataFrame:
    return A.species_year_change(_survey(spark, d), _taxa(spark, d))


def trait_group_abundance(spark: SparkSession, d: str) -> DataFrame:
    return A.trait_group_abundance(_survey(spark, d), _taxa(spark, d), _traits(spark, d),
                                   read_table(spark, d, "label_map"))


def threatened_species_records(spark: SparkSession, d: str) -> DataFrame:
    return A.threatened_species_records(_survey(spark, d), _taxa(spark, d), _traits(spark, d))


def breeding_without_records(spark: SparkSession, d: str) -> DataFrame:
    return A.breeding_without_records(read_table(spark, d, "breeding_sheet"), _survey(spark, d))


def late_upload_report(spark: SparkSession, d: str) -> DataFrame:
    return A.late_upload_report(_survey(spark, d))


def approx_species_richness(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_species_richness(_survey(spark, d), _taxa(spark, d))


def approx_count_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_count_quantiles(_survey(spark, d), _taxa(spark, d))


def species_density(spark: SparkSession, d: str) -> DataFrame:
    return E.species_density(_survey(spark, d), _taxa(spark, d))


def species_trend(spark: SparkSession, d: str) -> DataFrame:
    return E.species_trend(_survey(spark, d), _taxa(spark, d))


def species_range_polygons(spark: SparkSession, d: str) -> DataFrame:
    return ranges.species_range_polygons(_survey(spark, d), _taxa(spark, d))


def design_factor_effect(spark: SparkSession, d: str) -> DataFrame:
    return E.design_factor_effect(_survey(spark, d), _taxa(spark, d))


def site_community_change(spark: SparkSession, d: str) -> DataFrame:
    return E.site_community_change(_survey(spark, d), _taxa(spark, d))


def unit_year_report(spark: SparkSession, d: str) -> DataFrame:
    return E.unit_year_report(_survey(spark, d), _taxa(spark, d), _traits(spark, d))


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_not_null(_survey(spark, d))


def check_unique(spark: SparkSession, d: str) -> DataFrame:
    def t(name):
        return read_table(spark, d, name)

    return Q.check_unique({
        "taxonomy_releases": (t("taxonomy_releases"), ["species_code", "release_year"]),
        "trait_sheet": (t("trait_sheet"), ["species_code"]),
        "breeding_sheet": (t("breeding_sheet"), ["unit", "subunit", "sci_name"]),
        "correction_rules": (t("correction_rules"), ["rule_id"]),
        "label_map": (t("label_map"), ["input"]),
        "spelling_fixes": (t("spelling_fixes"), ["old_name"]),
    })


def check_foreign_keys(spark: SparkSession, d: str) -> DataFrame:
    def t(name):
        return read_table(spark, d, name)

    taxa = t("taxonomy_releases")
    cur = taxa.filter(F.col("release_year") == TX.CURRENT_RELEASE)
    xw = t("release_crosswalk")
    parts = [
        Q.missing_parents(t("survey_rows"), ["sci_name"], cur, ["scientific_name"], "survey_rows", "sci_name"),
        Q.missing_parents(t("breeding_sheet"), ["sci_name"], cur, ["scientific_name"], "breeding_sheet", "sci_name"),
        Q.missing_parents(t("interaction_sheet"), ["sci_name"], cur, ["scientific_name"], "interaction_sheet",
                          "sci_name"),
        Q.missing_parents(t("trait_sheet"), ["species_code"], cur, ["species_code"], "trait_sheet", "species_code"),
        Q.missing_parents(taxa, ["report_as", "release_year"], taxa, ["species_code", "release_year"],
                          "taxonomy_releases", "report_as"),
        Q.missing_parents(xw, ["from_code", "from_year"], taxa, ["species_code", "release_year"],
                          "release_crosswalk", "from_code"),
        Q.missing_parents(xw, ["to_code", "to_year"], taxa, ["species_code", "release_year"],
                          "release_crosswalk", "to_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.sum("row_count").alias("row_count"))


def check_predicates(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_predicates(_survey(spark, d))


def check_domains(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_domains(_survey(spark, d), _taxa(spark, d))


def check_sampling_design(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_sampling_design(_survey(spark, d))


def check_missed_visits(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_missed_visits(_survey(spark, d))


def check_single_event(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_single_event(_survey(spark, d))


def check_missing_text(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_missing_text(_survey(spark, d))


def check_point_names(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_point_names(_survey(spark, d))


def check_dates(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_dates(_survey(spark, d))


def check_counts(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_counts(_survey(spark, d))


def check_pilot(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_pilot(_survey(spark, d))


def check_design_totals(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_design_totals(_survey(spark, d))


def validation_requests(spark: SparkSession, d: str) -> DataFrame:
    """What each observer must verify; writes one list (folder) for each of them."""
    root = new_work_dir(spark, "validation_requests")
    survey = _survey(spark, d)
    requests = Q.validation_requests(survey, S.classify_points(survey)).withColumn("observer", F.col("monitors_name"))
    store.write_table(spark, requests.repartition("observer"), root, "requests", partition_by=["observer"])
    return store.read_table(spark, root, "requests").drop("observer")


# ---------------------------------------------------------------- streams


def _uploads(d: str) -> str:
    """The survey's files, whether the table is one file or a folder; a stream takes a single file only by a pattern."""
    return os.path.join(d, "survey_rows.[p]arquet")


def stream_survey_ingest(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "stream_ingest")
    out = U.ingest_uploads(spark, _uploads(d), root)
    return out.select("record_id", *POINT_COLS, "year", "latitude", "longitude", "sci_name", "uploaded_at")


def stream_daily_upload_counts(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "stream_uploads")
    records = U.ingest_uploads(spark, _uploads(d), root, validate=False)
    return U.daily_upload_counts(records)


def stream_visit_assembly(spark: SparkSession, d: str) -> DataFrame:
    root = new_work_dir(spark, "stream_visits")
    records = U.ingest_uploads(spark, _uploads(d), root, validate=False)
    summary, late = U.visit_assembly(records, _taxa(spark, d))
    store.write_table(spark, late, root, "late_records")
    return summary


# ---------------------------------------------------------------- model maintenance


def inherit_relations(spark: SparkSession, d: str) -> DataFrame:
    """Relations copied from 2023 taxon versions to their renamed 2024 successors."""
    taxa = _taxa(spark, d)
    changes = TX.change_log(TX.taxonomy_changes(taxa, read_table(spark, d, "release_crosswalk")))
    return TR.inherit_relations(taxa, changes, _traits(spark, d), read_table(spark, d, "label_map"), 2023, 2024)


def delete_with_references(spark: SparkSession, d: str) -> DataFrame:
    """Deletes deprecated 2023 taxon versions from a model holding both releases.

    Trait links and statuses of the deleted versions cascade, report_as links
    to them are set to null, and observations restrict the delete.
    """
    taxa = _taxa(spark, d)
    traits, lm = _traits(spark, d), read_table(spark, d, "label_map")
    versions = TX.load_taxonomy_release(taxa, 2023)["versions"].unionByName(
        TX.load_taxonomy_release(taxa, 2024)["versions"])
    relations = None
    for y in (2023, 2024):
        r = TR.species_relations(TR.matched_traits(traits, taxa, y), lm).withColumn(
            "taxon_version_id", stable_id("taxon_version", F.col("species_code"), F.lit(y)))
        relations = r if relations is None else relations.unionByName(r)
    relations = relations.withColumn("relation_id", stable_id("relation", "taxon_version_id", "relation", "value"))
    observations = M.extract_observations(_survey(spark, d), taxa)
    tables = {"taxon_version": versions, "species_relation": relations, "species_observation": observations}
    keys = {"taxon_version": "taxon_version_id", "species_relation": "relation_id",
            "species_observation": "observation_id"}
    refs = [
        R.Reference("species_relation", "taxon_version_id", "taxon_version", "taxon_version_id", R.CASCADE),
        R.Reference("taxon_version", "report_as_version_id", "taxon_version", "taxon_version_id", R.SET_NULL),
        R.Reference("species_observation", "taxon_id", "taxon_version", "taxon_version_id", R.RESTRICT),
    ]
    changes = TX.taxonomy_changes(taxa, read_table(spark, d, "release_crosswalk"))
    deprecated = changes.filter(F.col("change_type") == "deprecated").select(
        stable_id("taxon_version", F.col("from_code"), F.lit(2023)).alias("taxon_version_id"))
    return R.delete_with_references(tables, keys, refs, "taxon_version", deprecated).summary


def predict_breeding_status(spark: SparkSession, d: str) -> DataFrame:
    """Scores every recorded (unit, species); writes held-out predictions and the held-out ROC AUC."""
    root = new_work_dir(spark, "breeding_model")
    model = MD.predict_breeding_status(_survey(spark, d), read_table(spark, d, "breeding_sheet"), _taxa(spark, d))
    store.write_table(spark, model.held_out, root, "held_out_predictions")
    store.write_table(spark, spark.createDataFrame([("held_out_auc", float(model.held_out_auc))],
                                                   "metric string, value double"), root, "model_quality")
    store.write_table(spark, model.scores, root, "breeding_scores")
    return store.read_table(spark, root, "breeding_scores")


def rejected_observations(spark: SparkSession, d: str) -> DataFrame:
    """Survey rows whose named species resolves to no taxon of the current release."""
    return M.rejected_observations(_survey(spark, d), _taxa(spark, d)).select("record_id", "sci_name", "reason")


def points_without_position(spark: SparkSession, d: str) -> DataFrame:
    """Survey points with no row carrying both coordinates; the point table cannot place them."""
    return M.extract_points(_survey(spark, d)).filter(
        F.col("latitude").isNull() | F.col("longitude").isNull()).select(*POINT_COLS)


def taxon_change_log(spark: SparkSession, d: str) -> DataFrame:
    """The release-to-release change log with version ids and whether relations are inherited."""
    return TX.change_log(TX.taxonomy_changes(_taxa(spark, d), read_table(spark, d, "release_crosswalk")))


def breeding_model_quality(spark: SparkSession, d: str) -> DataFrame:
    """Held-out area under the ROC curve of the breeding model, cross-validated by (unit, species) pair."""
    model = MD.predict_breeding_status(_survey(spark, d), read_table(spark, d, "breeding_sheet"), _taxa(spark, d))
    return spark.createDataFrame([("held_out_auc", float(model.held_out_auc))], "metric string, value double")
