"""Normalizing the flat survey file into the monitoring model:
units, subunits, sites, points, campaigns, events, observations and breeding links.

Every entity is a distinct projection (or a grouped aggregate) of the survey
rows, and its id is a hash of its natural key, so parent ids are computed
rather than looked up and no join back to parents is needed. Per-visit
fields come from one row of the visit, chosen with `min_by` by record id,
which aggregates map-side even for very large visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.functions.ids import stable_id
from ornispark.operators.taxonomy import CURRENT_RELEASE, resolve_species, species_lookup
from ornispark.operators.repeats import fingerprint, set_apart, split_repeated
from ornispark.schema import POINT_KEY
from ornispark.sources.tables import staged

EVENT_FIELDS = ["time", "weather_desc", "temperature", "wind", "clouds", "precipitation", "disturbances",
                "monitors_name", "pilot"]


def unit_id():
    return stable_id("monitoring_unit", "unit")


def subunit_id():
    return F.when(F.col("subunit").isNotNull(), stable_id("monitoring_subunit", "unit", "subunit"))


def site_id():
    return stable_id("monitoring_site", "unit", "subunit", "site")


def point_id():
    return stable_id("monitoring_point", *POINT_KEY)


def campaign_id():
    return F.when(F.col("campaign").isNotNull(), stable_id("monitoring_campaign", "campaign"))


def with_visit_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", C.visit_date(F.col("date"), F.col("year"), F.col("season")))


def extract_units(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("unit").isNotNull()).select("unit").distinct()
            .select(unit_id().alias("unit_id"), F.col("unit").alias("unit_name")))


def extract_subunits(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("unit").isNotNull() & F.col("subunit").isNotNull()).select("unit", "subunit").distinct()
            .select(subunit_id().alias("subunit_id"), unit_id().alias("unit_id"),
                    F.col("unit").alias("unit_name"), F.col("subunit").alias("subunit_name")))


def extract_sites(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("unit").isNotNull() & F.col("site").isNotNull())
            .select("unit", "subunit", "site").distinct()
            .select(site_id().alias("site_id"), unit_id().alias("unit_id"), subunit_id().alias("subunit_id"),
                    F.col("unit").alias("unit_name"), F.col("subunit").alias("subunit_name"),
                    F.col("site").alias("site_name")))


def extract_points(df: DataFrame) -> DataFrame:
    """One row per point key: its latest position and the landscape factors of its latest row.

    Chosen rows are the located rows of the greatest year (or, without any,
    the rows of the greatest year); the position is the smallest among them
    and the factors come from the chosen row with the smallest record id.
    """
    rows = C.with_coordinates(df)
    unlocated = (~C.located()).alias("u")
    ny = (-F.col("year")).alias("ny")
    factors = ["habitat", "agriculture", "settlements", "dunes", "land_use"]
    agg = rows.groupBy(*POINT_KEY).agg(
        F.min_by(F.struct(F.col("latitude").alias("la"), F.col("longitude").alias("lo"), F.col("year").alias("yr")),
                 F.struct(unlocated, ny, F.col("latitude"), F.col("longitude"))).alias("_pos"),
        F.min_by(F.struct(*factors, F.col("record_id").alias("rid")),
                 F.struct(unlocated, ny, F.col("record_id"))).alias("_f"),
    )
    return agg.select(
        point_id().alias("point_id"), site_id().alias("site_id"), *POINT_KEY,
        F.when(F.col("_pos.lo").isNotNull(), F.col("_pos.la")).alias("latitude"),  # half a position is none
        F.when(F.col("_pos.la").isNotNull(), F.col("_pos.lo")).alias("longitude"),
        F.col("_f.habitat").alias("habitat_type"),
        *[F.col(f"_f.{c}").alias(c) for c in factors[1:]],
        F.col("_pos.yr").alias("position_year"), F.col("_f.rid").alias("factor_record_id"),
    )


def merge_points(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combines two point tables as if their rows had been extracted together.

    Each point row carries the year its position came from and the record its
    factors came from, so the merge applies the same choice as extract_points.
    """
    both = a.unionByName(b)
    unlocated = (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("u")
    ny = (-F.col("position_year")).alias("ny")
    attrs = ["habitat_type", "agriculture", "settlements", "dunes", "land_use", "factor_record_id"]
    agg = both.groupBy("point_id", "site_id", *POINT_KEY).agg(
        F.min_by(F.struct("latitude", "longitude", "position_year"),
                 F.struct(unlocated, ny, F.col("latitude"), F.col("longitude"))).alias("_pos"),
        F.min_by(F.struct(*attrs), F.struct(unlocated, ny, F.col("factor_record_id"))).alias("_f"))
    return agg.select("point_id", "site_id", *POINT_KEY, "_pos.latitude", "_pos.longitude",
                      *[F.col(f"_f.{c}").alias(c) for c in attrs[:-1]], "_pos.position_year", "_f.factor_record_id")


def extract_campaigns(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("campaign").isNotNull()).groupBy("campaign")
            .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"))
            .select(campaign_id().alias("campaign_id"), F.col("campaign").alias("campaign_code"),
                    "start_year", "end_year"))


def extract_events(df: DataFrame) -> DataFrame:
    """One row per visit (campaign, point key, visit date) with the fields of its smallest record.

    Most visits have the same fields in all records, so their distinct rows will do; only the
    records of the other visits are compared.
    """
    rows, visit = with_visit_date(df), ["campaign", *POINT_KEY, "event_date"]
    fields = F.when(F.col("record_id").isNotNull(), F.struct(*EVENT_FIELDS)).alias("_e")
    variants = staged(rows.select(*visit, fields).distinct(), "visits")
    disputed = staged(variants.groupBy(fingerprint(visit).alias("mark")).agg(F.count("*").alias("n")).filter("n > 1").select("mark"), "disputed")
    agreed, _ = set_apart(variants, visit, disputed)
    _, compared = set_apart(rows.select(*visit, "record_id", *EVENT_FIELDS), visit, disputed)
    agg = agreed.unionByName(compared.groupBy(*visit).agg(F.min_by(F.struct(*EVENT_FIELDS), F.col("record_id")).alias("_e")))
    return agg.select(
        stable_id("monitoring_event", "campaign", *POINT_KEY, "event_date").alias("event_id"),
        campaign_id().alias("campaign_id"), point_id().alias("point_id"),
        F.col("campaign").alias("campaign_code"), *POINT_KEY, "event_date",
        F.col("_e.time").alias("start_time"), F.col("_e.weather_desc").alias("weather_code"),
        F.col("_e.temperature").alias("temperature"), F.col("_e.wind").alias("wind"),
        F.col("_e.clouds").alias("clouds"), F.col("_e.precipitation").alias("precipitation"),
        F.col("_e.disturbances").alias("disturbances"), F.col("_e.monitors_name").alias("monitors_name"),
        F.coalesce(F.col("_e.pilot") == "True", F.lit(False)).alias("is_pilot"),
    )


def extract_observations(df: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """One observation per survey row whose species resolves, linked to its visit and taxon version.

    Repeated rows stay repeated; the observation id is the record id plus the
    row's occurrence number among its copies, so reloads are idempotent.
    """
    rows = with_visit_date(resolve_species(df, taxa, year=year))
    bands = {f"radius_{b[4:]}": F.coalesce(F.col(b), F.lit(0)) for b in
             ["rad_0_20", "rad_20_100", "rad_100_250", "rad_over_250"]}
    return with_occurrence(rows).select(
        stable_id("species_observation", "record_id", "occurrence").alias("observation_id"),
        stable_id("monitoring_event", "campaign", *POINT_KEY, "event_date").alias("event_id"),
        stable_id("taxon_version", F.col("species_code"), F.lit(year)).alias("taxon_id"),
        "record_id", "occurrence", F.col("campaign").alias("campaign_code"), *POINT_KEY, "event_date",
        "species_code", C.recode("protocol").alias("first_five_mins"),
        *[v.alias(k) for k, v in bands.items()],
        C.count_under_250().alias("count_under_250"),
        F.coalesce(F.col("interaction") == "yes", F.lit(False)).alias("is_interacting"),
        "notes",
    )


def with_occurrence(rows: DataFrame, key: str = "record_id") -> DataFrame:
    """Numbers the copies of each record 1..n, keeping every copy.

    Records that occur once, most of them, are number 1 and stay where they
    are. Copies of a record are identical, so they are counted by grouping on
    the whole row (a hash aggregation combined map-side, even when one record
    has a great many copies) and then regenerated with their occurrence numbers.
    """
    single, repeated = split_repeated(rows, [key])
    counted = repeated.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    numbered = counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("occurrence"))
    return single.withColumn("occurrence", F.lit(1).cast("bigint")).unionByName(numbered)


def rejected_observations(df: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Rows whose non-null scientific name resolves to no taxon."""
    lookup = species_lookup(taxa, year)
    named = df.filter(F.col("sci_name").isNotNull())
    return named.join(lookup, named["sci_name"] == lookup["scientific_name"], "left_anti").withColumn(
        "reason", F.lit("scientific name not in taxonomy"))


def extract_breeding(breeding: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """One breeding flag per (unit, species); any row with 1 makes it true, 0 and null count as false."""
    rows = resolve_species(breeding, taxa, year=year)
    return rows.groupBy("unit", "species_code").agg(
        F.coalesce(F.max(F.col("is_breeding") == 1), F.lit(False)).alias("is_breeding")).select(
        stable_id("species_breeding_relationship", "unit", "species_code").alias("relationship_id"),
        unit_id().alias("unit_id"), stable_id("taxon_version", F.col("species_code"), F.lit(year)).alias("taxon_id"),
        F.col("unit").alias("unit_name"), "species_code", "is_breeding")
