"""Integrity checks: model constraints (required values, keys, references,
row predicates, value domains) and survey-protocol rules.

Parquet enforces none of the model's constraints, so each is a job that
returns its violations instead of rejecting a write. Checks over several
columns unpivot them in one pass (`stack`) rather than scanning once per
column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.schema import (
    AGRICULTURE_LEVELS,
    BANDS,
    DUNE_TYPES,
    HABITAT_TYPES,
    LAND_USES,
    POINT_KEY,
    TAXON_CATEGORIES,
    WEATHER_CODES,
)


#: What every record must have.
REQUIRED = ["unit", "site", "point_name", "campaign", "year", "latitude", "longitude"]


def _stack(df: DataFrame, ids: list[str], named: list[tuple[str, Column]], name_col: str = "column_name",
           value_col: str = "value") -> DataFrame:
    """Unpivots named expressions into (ids..., name, value) rows in one pass."""
    pairs = F.array(*[F.struct(F.lit(n).alias("n"), e.alias("v")) for n, e in named])
    return df.select(*ids, F.explode(pairs).alias("_p")).select(
        *ids, F.col("_p.n").alias(name_col), F.col("_p.v").alias(value_col))


def check_not_null(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """(record_id, column_name) for each required value that is missing; coordinates must parse."""
    rows = C.with_coordinates(df)
    required = required or REQUIRED
    long = _stack(rows, ["record_id"], [(c, F.col(c).isNull()) for c in required], value_col="missing")
    return long.filter(F.col("missing")).select("record_id", "column_name").distinct()


def check_unique(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values held by two or more rows; a key containing a null never conflicts."""
    out = None
    for name, (df, keys) in tables.items():
        v = (df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("row_count"))
             .filter(F.col("row_count") > 1)
             .select(F.lit(name).alias("table_name"),
                     F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"), "row_count"))
        out = v if out is None else out.unionByName(v)
    return out


def missing_parents(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str],
                    table: str, column: str) -> DataFrame:
    """Non-null references of a child with no parent row, counted per value."""
    c = child.select(*[F.col(a).alias(f"_c{i}") for i, a in enumerate(child_cols)]).dropna()
    p = parent.select(*[F.col(a).alias(f"_p{i}") for i, a in enumerate(parent_cols)]).distinct()
    cond = None
    for i in range(len(child_cols)):
        e = F.col(f"_c{i}") == F.col(f"_p{i}")
        cond = e if cond is None else cond & e
    return c.join(p, cond, "left_anti").groupBy(F.col("_c0").alias("value")).agg(
        F.count("*").alias("row_count")).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                                "value", "row_count")


def check_predicates(df: DataFrame, checks: list[tuple[str, Column]] | None = None) -> DataFrame:
    """(record_id, column_name) for each row check that is false; a null result passes."""
    checks = checks or [(b, F.col(b) >= 0) for b in BANDS]
    long = _stack(df, ["record_id"], [(n, ~F.coalesce(e, F.lit(True))) for n, e in checks], value_col="fails")
    return long.filter(F.col("fails")).select("record_id", "column_name").distinct()


def survey_domains() -> list[tuple[str, Column, Column]]:
    """(column, value, passes) for each domain-checked survey column."""
    def enum(c, values):
        return (c, F.col(c), F.col(c).isin(*values))

    def coord(c, limit):
        v = C.parse_decimal(F.col(c))
        return (c, F.col(c), F.coalesce(F.abs(v) <= limit, F.lit(False)))

    return [
        enum("habitat", HABITAT_TYPES), enum("dunes", DUNE_TYPES), enum("land_use", LAND_USES),
        enum("agriculture", AGRICULTURE_LEVELS), enum("settlements", AGRICULTURE_LEVELS),
        enum("weather_desc", WEATHER_CODES), coord("lat", 90.0), coord("lon", 180.0),
    ]


def _domain_violations(df: DataFrame, table: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    named = [F.struct(F.lit(n).alias("n"), v.cast("string").alias("v"), ok.alias("ok")) for n, v, ok in checks]
    long = df.select(F.explode(F.array(*named)).alias("_p")).select("_p.*")
    return (long.filter(F.col("v").isNotNull() & ~F.col("ok")).groupBy("n", "v").agg(F.count("*").alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.col("n").alias("column_name"), F.col("v").alias("value"),
                    "row_count"))


def check_domains(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Values outside enumerations, coordinate ranges and text lengths, counted per value."""
    s = _domain_violations(survey, "survey_rows", survey_domains())
    t = _domain_violations(taxa, "taxonomy_releases", [
        ("category", F.col("category"), F.col("category").isin(*TAXON_CATEGORIES)),
        ("species_code", F.col("species_code"), F.length("species_code") <= 10),
    ])
    return s.unionByName(t)


def check_sampling_design(df: DataFrame, points_per_level: int = 3) -> DataFrame:
    """Groups of (unit, subunit, site, year, agriculture) whose distinct point count is not as designed."""
    return (df.groupBy("unit", "subunit", "site", "year", "agriculture")
            .agg(F.count_distinct("point_name").cast("int").alias("point_count"))
            .filter(F.col("point_count") != points_per_level))


def check_design_totals(df: DataFrame, points_per_site: int = 6) -> DataFrame:
    """Sites, subunits and units whose number of points in a year isn't as planned, missing or too many.

    A site has a fixed number of points; a subunit or unit that many for each of the most sites that it had in one year.
    """
    place = ["unit", "subunit", "site"]
    sites = df.select(*place, "point_name", "year").distinct().groupBy(*place, "year").agg(F.count("*").alias("points"))
    totals = sites.groupingSets([[*place, "year"], ["unit", "subunit", "year"], ["unit", "year"]], *place, "year").agg(
        F.sum("points").alias("point_count"), F.count("*").alias("sites"), F.grouping("subunit").alias("no_subunit"), F.grouping("site").alias("no_site"))
    level = F.when(F.col("no_site") == 0, "site").when(F.col("no_subunit") == 0, "subunit").otherwise("unit")
    most = F.max("sites").over(Window.partitionBy("level", *place))  # one row for each year
    return (totals.withColumn("level", level).filter((F.col("level") != "subunit") | F.col("subunit").isNotNull())
            .withColumn("planned_points", most * points_per_site).filter("point_count != planned_points")
            .select("level", *place, "year", "point_count", "planned_points"))


def check_missed_visits(df: DataFrame) -> DataFrame:
    """Point and year pairs where the point's site was surveyed that year but the point has no row."""
    site = ["unit", "subunit", "site"]
    site_years = df.select(*[F.col(c).alias(f"_s_{c}") for c in site], F.col("year").alias("_y")).distinct()
    points = df.select(*POINT_KEY).distinct()
    cond = None
    for c in site:
        e = points[c].eqNullSafe(site_years[f"_s_{c}"])
        cond = e if cond is None else cond & e
    expected = points.join(site_years, cond).select(*POINT_KEY, F.col("_y").alias("year"))
    actual = df.select(*[F.col(c).alias(f"_a_{c}") for c in POINT_KEY], F.col("year").alias("_a_year")).distinct()
    cond = None
    for c in POINT_KEY + ["year"]:
        e = expected[c].eqNullSafe(actual[f"_a_{c}"])
        cond = e if cond is None else cond & e
    return expected.join(actual, cond, "left_anti")


def check_single_event(df: DataFrame) -> DataFrame:
    """Points with more than one (date, time, observer, weather) in one campaign and season."""
    return (df.groupBy("campaign", "season", *POINT_KEY)
            .agg(F.count_distinct(F.struct("date", "time", "monitors_name", "weather_desc")).cast("int")
                 .alias("variant_count"))
            .filter(F.col("variant_count") > 1))


def check_missing_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(record_id, column_name) where a free-text value is blank instead of null."""
    cols = cols or ["monitors_name", "notes", "comment_weather", "comment_disturbances", "disturbances"]
    long = _stack(df, ["record_id"], [(c, ~F.col(c).rlike(r"(?U)\S")) for c in cols],
                  value_col="blank")
    return long.filter(F.col("blank")).select("record_id", "column_name").distinct()


def point_name_agrees() -> Column:
    """The point name is the site's first three letters in capitals, its number, `_`, N or F, and 1 to 3."""
    prefix = F.upper(F.substring("site", 1, 3))
    number = F.regexp_extract("site", r"([0-9]+)$", 1)
    level = F.when(F.col("agriculture") == "Near", F.lit("N")).when(F.col("agriculture") == "Far", F.lit("F"))
    expected = F.concat(prefix, number, F.lit("_"), level)
    name = F.col("point_name")
    ok = (prefix.rlike("^[A-Z]{3}$") & (number != "") & level.isNotNull()
          & (F.length(name) == F.length(expected) + 1) & name.startswith(expected)
          & F.substring(name, -1, 1).isin("1", "2", "3"))
    return F.coalesce(ok, F.lit(False))


def check_point_names(df: DataFrame) -> DataFrame:
    return (df.select(*POINT_KEY, "agriculture").distinct()
            .filter(~point_name_agrees()))


def date_problem() -> Column:
    d = C.written_date(F.col("date"))
    return (F.when(F.col("date").isNotNull() & d.isNull(), F.lit("unparsed_date"))
            .when(d.isNotNull() & (F.year(d) != F.col("year")), F.lit("date_year_mismatch")))


def check_dates(df: DataFrame) -> DataFrame:
    """(record_id, reason): dates that cannot be read, or whose year differs from the year column."""
    return df.select("record_id", date_problem().alias("reason")).filter(F.col("reason").isNotNull()).distinct()


def check_counts(df: DataFrame) -> DataFrame:
    """(record_id, reason) for empty visits with counts or species, and species without a count."""
    visit = ["campaign", *POINT_KEY, "date"]
    total = C.individuals()
    named_visits = df.groupBy(*visit).agg(F.max(F.col("sci_name").isNotNull()).alias("_has_species"))
    nv = named_visits.select(*[F.col(c).alias(f"_v_{c}") for c in visit], "_has_species")
    cond = None
    for c in visit:
        e = df[c].eqNullSafe(nv[f"_v_{c}"])
        cond = e if cond is None else cond & e
    empty = df.filter(F.col("sci_name").isNull())
    e = empty.join(nv, cond, "left")
    empty_reasons = e.select("record_id", F.array(
        F.when(total != 0, F.lit("empty_with_count")),
        F.when(F.coalesce(F.col("_has_species"), F.lit(False)), F.lit("empty_with_species"))).alias("_r"))
    named = df.filter(F.col("sci_name").isNotNull() & (total <= 0)).select(
        "record_id", F.array(F.lit("species_without_count")).alias("_r"))
    return (empty_reasons.unionByName(named).select("record_id", F.explode("_r").alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct())


def pilot_contradicts() -> Column:
    """Whether the pilot flag is missing in campaign T0 or set elsewhere."""
    c, p = F.col("campaign"), F.col("pilot")
    bad = ((c == "T0") & ~F.coalesce(p == "True", F.lit(False))) | (
        c.isNotNull() & (c != "T0") & ~F.coalesce(p == "False", F.lit(False)))
    return F.coalesce(bad, F.lit(False))


def check_pilot(df: DataFrame) -> DataFrame:
    """Records whose pilot flag contradicts the campaign: set in T0, false elsewhere."""
    return df.filter(pilot_contradicts()).select("record_id").distinct()


def validation_requests(df: DataFrame, point_classes: DataFrame) -> DataFrame:
    """Every record with a problem, all its problems, and the observer to ask.

    Problems that a row shows by itself are found in one pass; counts need the whole visit and
    positions the class of the point. point_classes: point keys with `point_class`.
    """
    rows = C.with_coordinates(df)
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in REQUIRED]) == 1
    negative = F.greatest(*[F.coalesce(F.col(b) < 0, F.lit(False)).cast("int") for b in BANDS]) == 1
    own = [("check_dates", date_problem().isNotNull()), ("check_not_null", missing), ("check_pilot", pilot_contradicts()), ("check_predicates", negative)]
    names = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in own]), lambda name: name.isNotNull())
    found = rows.select("record_id", F.explode(names).alias("problem"))
    counts = check_counts(df).select("record_id", F.lit("check_counts").alias("problem"))
    flagged = point_classes.filter(F.col("point_class") == "flagged").select(*[F.col(k).alias(f"_p_{k}") for k in POINT_KEY])
    same_point = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in POINT_KEY])
    moved = rows.filter(C.located()).join(flagged, same_point, "left_semi").select("record_id", F.lit("flagged_position").alias("problem"))
    problems = found.unionByName(counts).unionByName(moved).groupBy("record_id").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    name = F.regexp_replace("monitors_name", r"(?U)^\s+|\s+$", "")
    return df.dropDuplicates(["record_id"]).join(problems, "record_id").select(
        "record_id", F.when(~name.isin("", "unknown"), name).alias("monitors_name"), *POINT_KEY, "year", "date", "problems")
