"""Analytical reports over survey records: counts by habitat, visit effort,
detection rates, year-to-year change, trait groups, threatened species,
upload delays, approximate richness and quantiles, and dataset comparison.

Each report is one declarative plan: filters and projections reach the
parquet scan, aggregations are partial (map-side) before their shuffle, and
joins to species or trait tables are left to adaptive execution, which
broadcasts them only when their measured size is small. Where a report
counts a record once, repeated rows are removed first by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.taxonomy import CURRENT_RELEASE, resolve_species
from ornispark.operators.traits import matched_traits, trait_links
from ornispark.schema import POINT_KEY, THREATENED_CODES, WEATHER_LOOKUP


def with_visit_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", C.visit_date(F.col("date"), F.col("year"), F.col("season")))


def visit_key() -> Column:
    """A visit: (campaign, season, point key, visit date), nulls equal."""
    return F.struct("campaign", "season", *POINT_KEY, "event_date")


def counts_by_habitat(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    rows = resolve_species(survey.filter(F.col("habitat").isNotNull()), taxa)
    lookup_names = taxa.filter(F.col("release_year") == CURRENT_RELEASE).select(
        F.col("species_code").alias("_c"), F.col("scientific_name").alias("_n")).distinct()
    agg = rows.groupBy(F.col("habitat").alias("habitat_type"), "species_code").agg(
        F.sum(C.count_under_250()).cast("bigint").alias("total_count"))
    return (agg.join(lookup_names, agg["species_code"] == lookup_names["_c"])
            .select("habitat_type", "species_code", F.col("_n").alias("scientific_name"), "total_count")
            .orderBy("habitat_type", F.desc("total_count"), "species_code"))


def site_observations(survey: DataFrame, taxa: DataFrame, site: Column | str) -> DataFrame:
    rows = with_visit_date(resolve_species(survey.filter(F.col("site") == site), taxa))
    return rows.select(
        "record_id", "species_code", F.col("sci_name").alias("scientific_name"), "point_name", "site", "unit",
        "event_date", C.recode("protocol").alias("first_five_mins"), C.count_under_250().alias("count_under_250"))


def unit_breeding_species(breeding: DataFrame, taxa: DataFrame, unit: Column | str) -> DataFrame:
    rows = resolve_species(breeding.filter(F.col("unit") == unit), taxa)
    return rows.groupBy("species_code").agg(
        F.min("sci_name").alias("scientific_name"),
        F.coalesce(F.max(F.col("is_breeding") == 1), F.lit(False)).alias("is_breeding"))


def first_five_minutes(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    rows = with_visit_date(resolve_species(survey.filter(F.col("protocol") == "A"), taxa))
    return rows.select("record_id", F.col("sci_name").alias("scientific_name"), "event_date", "point_name", "site",
                       "unit", C.count_under_250().alias("count_under_250")).orderBy(F.desc("event_date"))


def weather_stats(survey: DataFrame) -> DataFrame:
    """Visits per weather description with first and last date, most frequent first."""
    spark = survey.sparkSession
    lookup = spark.createDataFrame(WEATHER_LOOKUP, "weather_code string, weather_description string")
    visits = with_visit_date(survey).groupBy("campaign", *POINT_KEY, "event_date").agg(
        F.min_by("weather_desc", "record_id").alias("weather_code"))
    stats = visits.filter(F.col("weather_code").isNotNull()).groupBy("weather_code").agg(
        F.count("*").alias("event_count"), F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"))
    return stats.join(lookup, "weather_code").select(
        "weather_code", "weather_description", "event_count", "first_date", "last_date").orderBy(
        F.desc("event_count"), "weather_code")


def unique_records(survey: DataFrame) -> DataFrame:
    return survey.dropDuplicates(["record_id"])


def survey_effort(survey: DataFrame) -> DataFrame:
    rows = with_visit_date(unique_records(survey))
    obs = F.trim(F.col("monitors_name"))
    observer = F.when(obs.isNotNull() & (obs != "") & (obs != "unknown"), obs)
    return rows.groupBy("unit", "year").agg(
        F.count_distinct(visit_key()).alias("visits"),
        F.count_distinct(F.struct(*POINT_KEY)).alias("points"),
        F.count_distinct(observer).alias("observers"),
        F.count("*").alias("records"))


def species_counts_by_unit_year(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    rows = resolve_species(unique_records(survey), taxa)
    return rows.groupBy("unit", "year", "species_code").agg(
        F.count("*").alias("records"), F.sum(C.individuals()).cast("bigint").alias("individuals"))


def species_detection_rate(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    rows = with_visit_date(survey)
    unit_visits = rows.groupBy("unit").agg(F.count_distinct(visit_key()).alias("unit_visits"))
    seen = resolve_species(rows, taxa).groupBy("unit", "species_code").agg(
        F.count_distinct(visit_key()).alias("visits_with_species"))
    return seen.join(unit_visits, seen["unit"].eqNullSafe(unit_visits["unit"])).select(
        seen["unit"], "species_code", "visits_with_species", "unit_visits",
        (F.col("visits_with_species") / F.col("unit_visits")).alias("detection_rate"))


def habitat_species_richness(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    rows = resolve_species(survey.filter(F.col("habitat").isNotNull()), taxa)
    return rows.groupBy("habitat", "year").agg(F.count_distinct("species_code").alias("species_count"))


def top_species_per_habitat(survey: DataFrame, taxa: DataFrame, k: int = 5) -> DataFrame:
    """The k most counted species per habitat, ties sharing a rank (so more than k rows can appear).

    The ranking window runs over the per-habitat species totals, one row per
    species, never over survey rows.
    """
    rows = resolve_species(unique_records(survey).filter(F.col("habitat").isNotNull()), taxa)
    totals = rows.groupBy("habitat", "species_code").agg(F.sum(C.count_under_250()).cast("bigint").alias("total"))
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("habitat").orderBy(F.desc("total"))))
    return ranked.filter(F.col("rank") <= k).select("habitat", "species_code", "total", F.col("rank").cast("int"))


def species_year_change(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per unit, species and survey year: individuals, the unit's previous survey year and the change."""
    uniq = unique_records(survey)
    rows = resolve_species(uniq, taxa)
    totals = rows.groupBy("unit", "species_code", "year").agg(F.sum(C.individuals()).cast("bigint").alias("ind"))
    years = uniq.select("unit", "year").distinct()
    years = years.withColumn("prev_year", F.lag("year").over(Window.partitionBy("unit").orderBy("year")))
    species = totals.select("unit", "species_code").distinct()
    grid = species.join(years, "unit")
    cur = totals.select("unit", "species_code", "year", "ind")
    prev = totals.select("unit", "species_code", F.col("year").alias("prev_year"), F.col("ind").alias("pind"))
    out = grid.join(cur, ["unit", "species_code", "year"], "left").join(
        prev, ["unit", "species_code", "prev_year"], "left")
    individuals = F.coalesce(F.col("ind"), F.lit(0)).cast("bigint")
    prev_ind = F.when(F.col("prev_year").isNotNull(), F.coalesce(F.col("pind"), F.lit(0))).cast("bigint")
    return out.select("unit", "species_code", "year", individuals.alias("individuals"), "prev_year",
                      prev_ind.alias("prev_individuals"), (individuals - prev_ind).alias("change"))


def trait_group_abundance(survey: DataFrame, taxa: DataFrame, traits: DataFrame, label_map: DataFrame) -> DataFrame:
    diets = trait_links(matched_traits(traits, taxa), label_map).filter(F.col("trait_table") == "diet_type").select(
        "species_code", F.col("value").alias("diet_type"))
    rows = resolve_species(unique_records(survey), taxa).select("record_id", "year", "species_code",
                                                                C.individuals().alias("ind"))
    return rows.join(diets, "species_code").groupBy("year", "diet_type").agg(
        F.count("*").alias("records"), F.sum("ind").cast("bigint").alias("individuals"))


def threatened_species_records(survey: DataFrame, taxa: DataFrame, traits: DataFrame) -> DataFrame:
    threatened = matched_traits(traits, taxa).filter(
        F.col("conservation_code_il2018").isin(*THREATENED_CODES)).select(
        "species_code", F.col("conservation_code_il2018").alias("conservation_code"))
    rows = resolve_species(unique_records(survey), taxa)
    return rows.join(threatened, "species_code").groupBy("unit", "species_code").agg(
        F.first("conservation_code").alias("conservation_code"), F.count("*").alias("records"),
        F.sum(C.individuals()).cast("bigint").alias("individuals"), F.max("year").alias("last_year"))


def breeding_without_records(breeding: DataFrame, survey: DataFrame) -> DataFrame:
    marked = breeding.filter(F.col("is_breeding") == 1).select("unit", "sci_name").distinct()
    seen = survey.select("unit", "sci_name").filter(F.col("sci_name").isNotNull())
    return marked.join(seen, ["unit", "sci_name"], "left_anti")


def late_upload_report(survey: DataFrame, late_days: int = 30) -> DataFrame:
    """Per unit and year: visits, visits uploaded more than late_days days after the visit, and the largest delay."""
    rows = with_visit_date(survey)
    visits = rows.groupBy("unit", "year", "campaign", "season", *[k for k in POINT_KEY if k != "unit"],
                          "event_date").agg(F.min("uploaded_at").alias("up"))
    seconds = F.timestamp_diff("SECOND", F.col("event_date").cast("timestamp_ntz"), F.col("up").cast("timestamp_ntz"))
    delay = F.floor(seconds / F.lit(86400)).cast("bigint")
    v = visits.withColumn("delay_days", delay)
    return v.groupBy("unit", "year").agg(
        F.count("*").alias("visits"), F.count_if(F.col("delay_days") > late_days).alias("late_visits"),
        F.max("delay_days").alias("max_delay_days"))


def approx_species_richness(survey: DataFrame, taxa: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = resolve_species(survey, taxa)
    return rows.groupBy("unit", "year").agg(
        F.approx_count_distinct("species_code", rsd).cast("double").alias("species_estimate"))


def approx_count_quantiles(survey: DataFrame, taxa: DataFrame, accuracy: int = 1000) -> DataFrame:
    rows = resolve_species(unique_records(survey), taxa)
    return rows.groupBy("species_code").agg(
        F.count("*").alias("records"),
        F.percentile_approx(C.individuals(), [0.5, 0.9], accuracy).alias("_q")).select(
        "species_code", "records", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"))


def diff_datasets(left: DataFrame, right: DataFrame, ignore: tuple[str, ...] = ("date", "monitors_name"),
                  coords: tuple[str, ...] = ("lat", "lon")) -> DataFrame:
    """Counts rows shared by, or only in, two versions of a table.

    Rows match when all shared columns except `ignore` are equal, nulls equal,
    with coordinates compared as numbers rounded to six places (text that is
    not a number compared as text). A row on the left matched by m rows on the
    right counts m times in `both`. Only a digest of each row is shuffled, and
    rows are counted per digest, so duplicates never multiply into pairs.
    """
    cols = [c for c in left.columns if c in right.columns and c not in ignore]

    def digests(df: DataFrame, side: int) -> DataFrame:
        values = []
        for c in cols:
            if c in coords:
                number = C.coordinate(F.col(c)) + F.lit(0.0)  # -0.0 equals 0.0
                values += [number.cast("string"), F.when(number.isNull(), F.col(c).cast("string"))]
            else:
                values.append(F.col(c).cast("string"))
        row = F.to_json(F.array(*values))  # keeps nulls and the bounds between values
        return df.select(F.unhex(F.sha2(row, 256)).alias("row"), F.lit(1 - side).alias("m"), F.lit(side).alias("n"))

    counts = digests(left, 0).union(digests(right, 1)).groupBy("row").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
    totals = counts.agg(F.sum(F.col("m") * F.col("n")).alias("both"), F.sum(F.when(F.col("n") == 0, F.col("m"))).alias("left_only"),
                        F.sum(F.when(F.col("m") == 0, F.col("n"))).alias("right_only"))
    return totals.selectExpr(
        "stack(3, 'both', cast(coalesce(both, 0) as bigint), 'left_only', cast(coalesce(left_only, 0) as bigint),"
        " 'right_only', cast(coalesce(right_only, 0) as bigint)) as (side, row_count)")
