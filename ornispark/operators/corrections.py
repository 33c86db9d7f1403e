"""Hand-written repair of survey rows.

The stage runs, in order: the harsh-weather fix, a place-name spelling fix,
deletion of artifact rows, one batch of correction rules, second-stage renames
near given positions, and position imputation from other years and from
sibling rows.

Rules are data (a rule table), never code. The rule batch is applied with a
single join: the rules of each (unit, site, point name) are collected into one
array sorted by rule id, each survey row is joined to its key's array, and
higher-order functions narrow the array to the rules that match the row. All
rules therefore see the input rows, not one another's results, so swaps and
chains behave as a simultaneous update; on overlap the largest rule id wins
per column. Survey rows are never multiplied by the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.repeats import sent_if_small
from ornispark.sources.tables import staged

RULE_KEY = ["unit", "site", "point_name"]
WEATHER_FROM_HARSH = "windy.rain_bursts"


@dataclass
class Corrected:
    rows: DataFrame
    stats: DataFrame


def harsh_weather_update(df: DataFrame) -> DataFrame:
    """Where disturbances is `harsh_weather`, moves its comment to the weather fields."""
    harsh = F.col("disturbances") == F.lit("harsh_weather")
    harsh = F.coalesce(harsh, F.lit(False))
    return df.withColumns({
        "comment_weather": F.when(harsh, F.col("comment_disturbances")).otherwise(F.col("comment_weather")),
        "weather_desc": F.when(harsh, F.lit(WEATHER_FROM_HARSH)).otherwise(F.col("weather_desc")),
        "disturbances": F.when(harsh, F.lit(None).cast("string")).otherwise(F.col("disturbances")),
        "comment_disturbances": F.when(harsh, F.lit(None).cast("string")).otherwise(F.col("comment_disturbances")),
    })


def harsh_weather_hits(df: DataFrame) -> Column:
    return F.count_if(F.coalesce(F.col("disturbances") == "harsh_weather", F.lit(False)))


def replace_spelling(df: DataFrame, cols: list[str], old: str, new: str) -> DataFrame:
    """Replaces every occurrence of a substring in the listed columns that exist.

    Adds `changed_cells`: how many of the row's listed cells changed.
    """
    present = [c for c in cols if c in df.columns]
    out = df.withColumns({f"_before_{c}": F.col(c) for c in present})
    out = out.withColumns({c: F.replace(F.col(c), F.lit(old), F.lit(new)) for c in present})
    changed = sum((~F.col(c).eqNullSafe(F.col(f"_before_{c}"))).cast("int") for c in present)
    return out.withColumn("changed_cells", changed if present else F.lit(0)).drop(
        *[f"_before_{c}" for c in present])


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Drops rows where the predicate is true; rows where it is null stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def artifact_predicate() -> Column:
    return F.col("point_name").startswith("TEST")


def _rule_struct(rules: DataFrame) -> Column:
    return F.struct(
        "rule_id", "years", "near_lat", "near_lon", "tolerance", "date_contains", "species_counts",
        "new_name", "new_lat", "new_lon", "new_time",
    )


def rules_by_key(rules: DataFrame, key: list[str] = RULE_KEY) -> DataFrame:
    """One row per rule key with its rules in one array, ordered by rule id."""
    return rules.groupBy(*key).agg(F.array_sort(F.collect_list(_rule_struct(rules))).alias("_rules"))


def _batch_match(r: Column) -> Column:
    """Whether rule r matches the current row (the batch's inclusive predicates)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    years_ok = r["years"].isNull() | F.coalesce(F.array_contains(r["years"], F.col("year")), F.lit(False))
    date_ok = r["date_contains"].isNull() | F.coalesce(F.col("date").contains(r["date_contains"]), F.lit(False))
    tol = F.coalesce(r["tolerance"], F.lit(0.0))
    lat_ok = r["near_lat"].isNull() | F.coalesce(F.abs(lat - r["near_lat"]) <= tol, F.lit(False))
    lon_ok = r["near_lon"].isNull() | F.coalesce(F.abs(lon - r["near_lon"]) <= tol, F.lit(False))
    pair_ok = r["species_counts"].isNull() | F.coalesce(F.exists(
        r["species_counts"],
        lambda p: (p["sci_name"] == F.col("sci_name")) & (p["total_count"] == F.col("total_count")),
    ), F.lit(False))
    return years_ok & date_ok & lat_ok & lon_ok & pair_ok


def _last_set(matched: Column, field: str) -> Column:
    """The value of `field` from the matching rule with the largest id that sets it."""
    setting = F.filter(matched, lambda r: r[field].isNotNull())
    return F.try_element_at(setting, F.lit(-1))[field]


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds `_matched`: the rules of the row's key that match it, by ascending rule id."""
    rows = df if "latitude" in df.columns else C.with_coordinates(df)
    keyed = sent_if_small(rules_by_key(rules))
    joined = rows.join(keyed, RULE_KEY, "left")
    # Rows whose point has no rule (most rows) skip the array work: their match list is null.
    return joined.withColumn("_matched", F.when(F.col("_rules").isNotNull(), F.filter(F.col("_rules"), _batch_match))
                             ).drop("_rules")


def apply_rule_batch(df: DataFrame, rules: DataFrame) -> Corrected:
    """Applies a batch of correction rules at once; returns rows and per-rule hit counts."""
    m = match_rules(df, rules)
    return Corrected(rows=m.withColumns(_assigned()).drop("_matched"), stats=rule_hits(m, rules))


def _assigned() -> dict[str, Column]:
    """What the matching rules set in a row."""
    return {
        "point_name": _new_name("_matched"),
        "latitude": F.coalesce(_last_set(F.col("_matched"), "new_lat"), F.col("latitude")),
        "longitude": F.coalesce(_last_set(F.col("_matched"), "new_lon"), F.col("longitude")),
        "time": F.coalesce(_last_set(F.col("_matched"), "new_time"), F.col("time")),
    }


def rule_hits(matched_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows matched per rule (repeats counted), zero for rules that match nothing."""
    hits = (matched_rows.select(F.explode(F.transform(F.col("_matched"), lambda r: r["rule_id"])).alias("rule_id"))
            .groupBy("rule_id").agg(F.count("*").alias("hit_rows")))
    return rules.select("rule_id").join(hits, "rule_id", "left").select(
        "rule_id", F.coalesce(F.col("hit_rows"), F.lit(0)).cast("bigint").alias("hit_rows"))


def correction_rule_hits(df: DataFrame, rules: DataFrame, strict: bool = False) -> DataFrame:
    """Rule hit counts on the input rows; in strict mode a rule that matches nothing is an error."""
    stats = rule_hits(match_rules(df, rules), rules)
    if strict:
        check_rule_hits(stats)
    return stats


def check_rule_hits(stats: DataFrame) -> None:
    dead = stats.filter(F.col("hit_rows") == 0).select("rule_id").collect()
    if dead:
        raise ValueError(f"correction rules matched no row: {[r.rule_id for r in dead]}")


def near_rules(rules: DataFrame) -> DataFrame:
    """The second-stage renames: rules with a position, a tolerance and a new name."""
    return rules.filter(F.col("near_lat").isNotNull() & F.col("near_lon").isNotNull()
                        & F.col("tolerance").isNotNull() & F.col("new_name").isNotNull())


def match_near_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds `_near`: the second-stage renames whose box holds the row's position strictly inside, by ascending rule id."""
    rows = df if "latitude" in df.columns else C.with_coordinates(df)
    joined = rows.join(sent_if_small(rules_by_key(near_rules(rules))), RULE_KEY, "left")

    def hit(r):
        years_ok = r["years"].isNull() | F.coalesce(F.array_contains(r["years"], F.col("year")), F.lit(False))
        box = ((F.abs(F.col("latitude") - r["near_lat"]) < r["tolerance"])
               & (F.abs(F.col("longitude") - r["near_lon"]) < r["tolerance"]))
        return years_ok & F.coalesce(box, F.lit(False))

    return joined.withColumn("_near", F.when(F.col("_rules").isNotNull(), F.filter(F.col("_rules"), hit))).drop("_rules")


def rename_near_position(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Renames rows whose position lies strictly inside a rule's box; the largest rule id wins."""
    return match_near_rules(df, rules).withColumn("point_name", _new_name("_near")).drop("_near")


def _new_name(matched: str) -> Column:
    return F.coalesce(_last_set(F.col(matched), "new_name"), F.col("point_name"))


def _mode_donors(donors: DataFrame, key: list[str]) -> DataFrame:
    """Most frequent latitude and longitude per key, independently, ties to the smallest value.

    Values are counted first, so a key with very many rows is combined before it is shuffled.
    """
    values = donors.select(*key, F.posexplode(F.array("latitude", "longitude")).alias("axis", "value")).filter("value IS NOT NULL")
    counted = values.groupBy(*key, "axis", "value").agg(F.count("*").alias("n"))
    best = lambda axis: F.min_by(F.when(F.col("axis") == axis, F.col("value")), F.when(F.col("axis") == axis, F.struct(-F.col("n"), "value")))
    return counted.groupBy(*key).agg(best(0).alias("_d_lat"), best(1).alias("_d_lon"))


def _with_donor(joined: DataFrame, columns: list[str], mark: str | None) -> DataFrame:
    """Rows with the coordinates that their donor has; `mark` names a column that tells which rows have one."""
    found = {mark: F.col("_d_lat").isNotNull() | F.col("_d_lon").isNotNull()} if mark else {}
    return joined.withColumns({
        "latitude": F.coalesce(F.col("_d_lat"), F.col("latitude")),
        "longitude": F.coalesce(F.col("_d_lon"), F.col("longitude")), **found,
    }).select(*columns, *found)


def impute_from_other_years(df: DataFrame, year: int, key: list[str] = RULE_KEY, mark: str | None = None) -> DataFrame:
    """Overwrites one year's positions with the most frequent position of the key's other years.

    With `mark`, a column of that name is true for the rows that found a position.
    """
    donors = _mode_donors(df.filter(F.col("year") != F.lit(year)), key)
    target = F.coalesce(F.col("year") == F.lit(year), F.lit(False))
    # Only the target year's rows meet the donors; all other rows pass through without a shuffle.
    fixed = _with_donor(df.filter(target).join(donors, key, "left"), df.columns, mark)
    return df.filter(~target).unionByName(fixed, allowMissingColumns=True)


def impute_from_siblings(df: DataFrame, chosen: Column, key: list[str], mark: str | None = None) -> DataFrame:
    """Overwrites chosen rows' positions with the most frequent position of the other rows of their group.

    The group key is null-safe: null subunits group together. With `mark`, a column of that
    name is true for the rows that found a position.
    """
    marked = df.withColumn("_chosen", F.coalesce(chosen, F.lit(False)))
    donors = _mode_donors(marked.filter(~F.col("_chosen")).select(*key, "latitude", "longitude"), key)
    d = donors.select(*[F.col(k).alias(f"_dk_{k}") for k in key], "_d_lat", "_d_lon")
    cond = None
    for k in key:
        c = marked[k].eqNullSafe(d[f"_dk_{k}"])
        cond = c if cond is None else cond & c
    # Only chosen rows meet the donors; all other rows pass through without a shuffle.
    fixed = _with_donor(marked.filter(F.col("_chosen")).join(d, cond, "left"), df.columns, mark)
    return marked.filter(~F.col("_chosen")).drop("_chosen").unionByName(fixed, allowMissingColumns=True)


#: Steps of the repair stage that count rows or cells: (stage, metric, what is counted).
COUNTED_STEPS = [
    ("weather", "rows_changed", "_harsh"), ("spelling", "unit", "_spelled_unit"), ("spelling", "site", "_spelled_site"),
    ("spelling", "point_name", "_spelled_point_name"), ("artifacts", "rows_deleted", "_artifact"),
]
IMPUTED = [("other_years", "rows_imputed", "_from_years"), ("siblings", "rows_imputed", "_from_siblings")]


def counted_marks(rows: DataFrame, marks: list[tuple[str, str, str]]) -> DataFrame:
    """(stage, metric, value) for boolean columns: how many rows have each; zeros included."""
    counts = rows.agg(*[F.count_if(F.col(mark)).alias(mark) for _, _, mark in marks])
    named = [F.struct(F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), F.col(mark).alias("value")) for stage, metric, mark in marks]
    return counts.select(F.explode(F.array(*named)).alias("m")).select("m.*")


def _hits_by_rule(rows: DataFrame, column: str, step: str, rules: DataFrame) -> DataFrame:
    """(step, rule_id, hits) for every rule of a step, zeros included."""
    hits = rows.select(F.explode(column).alias("rule_id")).groupBy("rule_id").agg(F.count("*").alias("hits"))
    return rules.select("rule_id").join(hits, "rule_id", "left").select(F.lit(step).alias("step"), "rule_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))


def repair(df: DataFrame, rules: DataFrame, impute_year: int = 2012, spelling: tuple[str, str] = ("h ", " "),
           spelling_cols: tuple[str, ...] = ("unit", "site", "point_name")) -> Corrected:
    """The whole repair stage, in order. `rows` keeps the marks of IMPUTED; `stats` has (step, metric, rule_id, hits).

    Every row is written once with what each step did to it, deleted rows included, so all
    counts are read from a few columns of what was written: exact, even if tasks ran twice.
    """
    old, new = spelling
    rows = C.with_coordinates(df).withColumns({"orig_lat": F.col("lat"), "orig_lon": F.col("lon"),
                                               "_harsh": F.coalesce(F.col("disturbances") == "harsh_weather", F.lit(False))})
    rows = harsh_weather_update(rows).withColumns({f"_spelled_{c}": F.coalesce(F.col(c).contains(old), F.lit(False)) for c in spelling_cols})
    rows = replace_spelling(rows, list(spelling_cols), old, new).drop("changed_cells")
    rows = match_rules(rows.withColumn("_artifact", F.coalesce(artifact_predicate(), F.lit(False))), rules)
    rows = rows.withColumn("_matched", F.when(~F.col("_artifact"), F.col("_matched")))  # deleted before the rules apply
    rows = match_near_rules(rows.withColumns(_assigned()), rules)
    rows = rows.withColumn("_near", F.when(~F.col("_artifact"), F.col("_near"))).withColumn("point_name", _new_name("_near"))
    rows = staged(rows.withColumns({"_matched": F.col("_matched.rule_id"), "_near": F.col("_near.rule_id")}), "repaired")

    marks = [mark for _, _, mark in COUNTED_STEPS]
    kept = rows.filter(~F.col("_artifact")).drop(*marks, "_matched", "_near")
    kept = impute_from_other_years(kept, impute_year, mark=IMPUTED[0][2])
    kept = impute_from_siblings(kept, F.col("latitude").isNull() | F.col("longitude").isNull(),
                                ["unit", "subunit", "site", "point_name", "year"], mark=IMPUTED[1][2])
    counts = counted_marks(rows, COUNTED_STEPS).select(F.col("stage").alias("step"), "metric", F.lit(None).cast("bigint").alias("rule_id"), F.col("value").alias("hits"))
    by_rule = _hits_by_rule(rows, "_matched", "rule_batch", rules).unionByName(_hits_by_rule(rows, "_near", "near_position", near_rules(rules)))
    return Corrected(rows=kept, stats=counts.unionByName(by_rule.withColumn("metric", F.lit("hits"))))


def correct_survey_rows(df: DataFrame, rules: DataFrame, impute_year: int = 2012) -> Corrected:
    """The repaired rows, and what each step of the repair counted."""
    done = repair(df, rules, impute_year)
    return Corrected(rows=done.rows.drop(*[mark for _, _, mark in IMPUTED]), stats=done.stats)
