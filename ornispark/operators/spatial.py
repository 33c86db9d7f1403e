"""Spatial reconciliation of survey points.

Two questions are answered here: does a point name keep one position across
years (position history, spread, classes, snapping, flag reports, nearest
neighbours), and does one place carry one name (grid-cell name conflicts,
unification, names within a radius, proximity clusters).

Scale notes:
- A point's spread is the diameter of its distinct positions. Up to
  FEW_POSITIONS are compared with each other. Where a point has more, a
  polygon around them, built from the outermost position in each of
  DIRECTIONS directions (mergeable, so a hot point is combined map-side),
  tells which could be farthest apart, and only those are compared.
- Radius and nearest-neighbour searches are equi-joins on cube cells of
  Earth-centred coordinates: one side is expanded to its 27 neighbouring
  cells, so only nearby pairs are ever formed, with no pole or date-line
  cases. The nearest-neighbour search widens the cell in rounds until every
  query is resolved, writing what is left between rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.functions import geo
from ornispark.operators.clusters import proximity_groups
from ornispark.operators.repeats import MOST_SENT, fingerprint, sent_if_small
from ornispark.schema import MEAN_EARTH_RADIUS_M, POINT_KEY
from ornispark.sources.tables import staged

FEW_POSITIONS = 64
DIRECTIONS = 64
RIM_BLOCKS = 16
DEFAULT_THRESHOLD_M = 100.0
UNIQUE, CORRECTED, FLAGGED = "unique", "auto_corrected", "flagged"


def _with_coords(df: DataFrame) -> DataFrame:
    return df if "latitude" in df.columns else C.with_coordinates(df)


def located_rows(df: DataFrame) -> DataFrame:
    return _with_coords(df).filter(C.located())


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], rprefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{rprefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def prefixed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- positions


def position_history(df: DataFrame, keys: list[str] = POINT_KEY) -> DataFrame:
    """One row per point and distinct position, with the sorted distinct years it was used."""
    yearly = located_rows(df).groupBy(*keys, "latitude", "longitude", "year").agg(F.count("*").alias("n"))
    return (yearly.groupBy(*keys, "latitude", "longitude")
            .agg(F.array_sort(F.collect_list("year")).alias("years"),
                 F.sum("n").alias("row_count"),
                 F.max("year").alias("last_year"))
            .withColumn("years_text", F.array_join(F.transform("years", lambda y: F.format_string("%04d", y)), ";")))


def _longest(positions: Column) -> Column:
    """Largest straight-line distance between two structs of three coordinates in a short array."""
    return F.sqrt(F.array_max(F.transform(positions, lambda a: F.array_max(F.transform(positions, lambda b: _apart2(a, b))))))


def _apart2(a: Column, b: Column) -> Column:
    return (a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2 + (a["z"] - b["z"]) ** 2


def _on_tangent_plane(placed: DataFrame, keys: list[str]) -> DataFrame:
    """The positions turned so that x and y lie in the plane that touches the Earth at their centre, and z points up."""
    centre = placed.groupBy(*keys).agg(F.array(F.avg("x"), F.avg("y"), F.avg("z")).alias("_up"))
    length = F.sqrt(sum(F.col("_up")[i] ** 2 for i in range(3)))
    up = F.when(length > 1.0, F.transform("_up", lambda v: v / length)).otherwise(F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)))
    u = [F.col("_up")[i] for i in range(3)]
    side = F.when(F.abs(u[2]) < 0.9, F.array(-u[1], u[0], F.lit(0.0))).otherwise(F.array(F.lit(0.0), -u[2], u[1]))
    e = [F.col("_side")[i] / F.sqrt(sum(F.col("_side")[j] ** 2 for j in range(3))) for i in range(3)]
    n = [u[1] * e[2] - u[2] * e[1], u[2] * e[0] - u[0] * e[2], u[0] * e[1] - u[1] * e[0]]
    frames = centre.withColumn("_up", up).withColumn("_side", side).select(*keys, F.array(*e).alias("_e"), F.array(*n).alias("_n"), "_up")
    turned = [sum(F.col(c) * F.col(axis)[i] for i, c in enumerate("xyz")).alias(name) for axis, name in (("_e", "x"), ("_n", "y"), ("_up", "z"))]
    return _join_null_safe(placed, frames, keys).select(*keys, *turned)


def _rim_chords(placed: DataFrame, keys: list[str]) -> DataFrame:
    """The largest straight-line distance (`chord`) of points with many positions.

    The outermost positions in DIRECTIONS directions give a distance that is reached, and the
    tangents through them form a polygon around all positions. No position is farther from another
    than from the polygon's farthest corner, so only positions for which that is far enough are compared.
    """
    plane = _on_tangent_plane(placed, keys)
    step = 2 * math.pi / DIRECTIONS
    outward = F.col("x") * F.cos(F.col("k") * step) + F.col("y") * F.sin(F.col("k") * step)
    outermost = plane.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(DIRECTIONS - 1)))).groupBy(*keys, "k").agg(
        F.max(F.struct(outward.alias("reach"), "x", "y", "z")).alias("top"), (F.max("z") - F.min("z")).alias("height"))
    bounds = outermost.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("k", "top"))).alias("tops"), F.max("height").alias("height"))

    def corner(this: Column, i: Column) -> Column:
        reach, following = this["top"]["reach"], F.col("tops")[(i + 1) % DIRECTIONS]["top"]["reach"]
        x = (reach * F.sin((i + 1) * step) - following * F.sin(i * step)) / math.sin(step)
        y = (following * F.cos(i * step) - reach * F.cos((i + 1) * step)) / math.sin(step)
        return F.struct(x.alias("x"), y.alias("y"))

    bounds = bounds.select(*keys, "height", F.transform("tops", corner).alias("corners"), F.transform("tops", lambda t: t["top"]).alias("tops"))
    bounds = bounds.select(*keys, "height", "corners", _longest(F.col("tops")).alias("known"))
    farthest2 = F.array_max(F.transform("corners", lambda c: (F.col("x") - c["x"]) ** 2 + (F.col("y") - c["y"]) ** 2)) + F.col("height") ** 2
    rim = _join_null_safe(plane, bounds, keys).filter(farthest2 >= F.col("known") ** 2 * (1 - 1e-9)).select(*keys, F.struct("x", "y", "z").alias("p"))
    # A point's pairs are spread over several tasks: each position meets one block of the others at a time.
    one = rim.withColumn("block", F.pmod(F.xxhash64("p"), F.lit(RIM_BLOCKS)))
    other = rim.withColumnRenamed("p", "q").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(RIM_BLOCKS - 1)).cast("array<bigint>")))
    return _join_null_safe(one, other, [*keys, "block"]).groupBy(*keys).agg(F.sqrt(F.max(_apart2(F.col("p"), F.col("q")))).alias("chord"))


def _spreads(history: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """The largest distance in metres between two positions (`spread_m`) of each point with several, all on Earth."""
    x, y, z = geo.ecef(F.col("latitude"), F.col("longitude"))
    several = points.filter((F.col("position_count") > 1) & ~F.col("_bad_lat")).select(*keys, "position_count")
    placed = _join_null_safe(history.select(*keys, x.alias("x"), y.alias("y"), z.alias("z")), several, keys)
    many = F.col("position_count") > FEW_POSITIONS
    chords = placed.filter(~many).groupBy(*keys).agg(F.collect_list(F.struct("x", "y", "z")).alias("all")).select(*keys, _longest(F.col("all")).alias("chord"))
    if not several.filter(many).isEmpty():
        chords = chords.unionByName(_rim_chords(placed.filter(many).select(*keys, "x", "y", "z"), keys))
    return chords.select(*keys, geo.chord_to_arc(F.col("chord")).alias("spread_m"))


def point_summary(df: DataFrame, keys: list[str] = POINT_KEY, threshold_m: float = DEFAULT_THRESHOLD_M,
                  history: DataFrame | None = None) -> DataFrame:
    """One row per point with located rows: positions, spread, class and the latest position.

    Columns: position_count, row_count, years, spread_m (null for one position or a
    latitude beyond +-90), point_class, chosen_latitude/longitude/year (the located
    row with the greatest year, ties to the smallest latitude, then longitude).

    The survey is read once and reduced to its distinct positions, from which all
    else follows; pass them as `history` where they are already written.
    """
    history = history if history is not None else staged(position_history(df, keys), "positions")
    points = staged(history.groupBy(*keys).agg(
        F.count("*").cast("int").alias("position_count"),
        F.sum("row_count").alias("row_count"),
        F.max(~geo.valid_latitude(F.col("latitude"))).alias("_bad_lat"),
        F.max(F.struct(F.col("last_year").alias("year"), (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west"))).alias("_latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("years")))).alias("years")), "points")
    cls = (F.when(F.col("position_count") == 1, F.lit(UNIQUE))
           .when(F.col("_bad_lat") | (F.col("spread_m") > F.lit(threshold_m)), F.lit(FLAGGED))
           .otherwise(F.lit(CORRECTED)))
    return (_join_null_safe(points, _spreads(history, points, keys), keys, "left").withColumns({
        "point_class": cls, "chosen_latitude": -F.col("_latest.south"), "chosen_longitude": -F.col("_latest.west"),
        "chosen_year": F.col("_latest.year")}).drop("_bad_lat", "_latest"))


def position_spread(df: DataFrame, keys: list[str] = POINT_KEY) -> DataFrame:
    return point_summary(df, keys).filter(F.col("position_count") >= 2).select(
        *keys, "position_count", "spread_m")


def classify_points(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY) -> DataFrame:
    return point_summary(df, keys, threshold_m).select(*keys, "position_count", "spread_m", "point_class")


def snap_to_latest(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY) -> DataFrame:
    return point_summary(df, keys, threshold_m).filter(F.col("point_class") == CORRECTED).select(
        *keys, F.col("chosen_latitude").alias("latitude"), F.col("chosen_longitude").alias("longitude"),
        F.col("chosen_year").alias("year"))


def snap_audit(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY,
               summary: DataFrame | None = None) -> DataFrame:
    summary = summary if summary is not None else point_summary(df, keys, threshold_m)
    return summary.filter(F.col("point_class") == CORRECTED).select(
        *keys, "position_count",
        F.array_join(F.transform("years", lambda y: F.format_string("%04d", y)), ";").alias("years_text"),
        "spread_m", "chosen_latitude", "chosen_longitude", "chosen_year", "row_count")


def flagged_points(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY,
                   summary: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Each flagged point with its spread, counts and every position with its years."""
    history = history if history is not None else staged(position_history(df, keys), "positions")
    summary = summary if summary is not None else point_summary(df, keys, threshold_m, history)
    summary = summary.filter(F.col("point_class") == FLAGGED)
    flagged_hist = _semi_null_safe(history, summary.select(*keys), keys)
    positions = flagged_hist.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("latitude", "longitude", "years"))).alias("positions"))
    return _join_null_safe(summary.select(*keys, "spread_m", "position_count", "row_count"), positions, keys, "left")


def _semi_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    r = prefixed(right, keys, "_r_")
    return left.join(r, null_safe_on(left, r, keys, "_r_"), how)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = prefixed(right, keys, "_r_")
    return left.join(r, null_safe_on(left, r, keys, "_r_"), how).drop(*[f"_r_{k}" for k in keys])


@dataclass
class CleanedPositions:
    rows: DataFrame
    dropped: DataFrame
    flagged: DataFrame
    audit: DataFrame
    summary: DataFrame


def _with_class(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the class and chosen position of their point to the rows marked `_located`.

    `summary` lists the points of all these rows. So where no two of them have the same fingerprint, it
    tells them apart, and the points that aren't unique are sent to the rows instead of shuffling these.
    """
    values = ["point_class", "chosen_latitude", "chosen_longitude"]
    marked = summary.select(fingerprint(keys).alias("_mark"), *values)
    several = marked.filter(F.col("point_class") != UNIQUE)
    if several.count() > MOST_SENT or not marked.groupBy("_mark").count().filter("count > 1").isEmpty():
        j = prefixed(summary.select(*keys, *values), keys, "_c_")
        return rows.join(j, null_safe_on(rows, j, keys, "_c_") & F.col("_located"), "left").drop(*[f"_c_{k}" for k in keys])
    found = rows.join(F.broadcast(several), (fingerprint(keys) == F.col("_mark")) & F.col("_located"), "left").drop("_mark")
    return found.withColumn("point_class", F.coalesce("point_class", F.when(F.col("_located"), F.lit(UNIQUE))))


def clean_point_positions(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M,
                          keys: list[str] = POINT_KEY) -> CleanedPositions:
    """Snaps auto-corrected points to their latest position and drops located rows of flagged points.

    Rows missing a coordinate are kept unchanged with a null class. `orig_lat`
    and `orig_lon` keep the raw text.
    """
    rows = _with_coords(df)
    if "orig_lat" not in rows.columns:
        rows = rows.withColumns({"orig_lat": F.col("lat"), "orig_lon": F.col("lon")})
    # One row per point, reused by the cleaned rows and all three reports: computed once, lineage cut.
    history = staged(position_history(rows, keys), "positions")
    summary = staged(point_summary(rows, keys, threshold_m, history), "point_summary")
    joined = _with_class(rows.withColumn("_located", C.located()), summary, keys)
    corrected = F.col("point_class") == F.lit(CORRECTED)
    out = joined.withColumns({
        "latitude": F.when(corrected, F.col("chosen_latitude")).otherwise(F.col("latitude")),
        "longitude": F.when(corrected, F.col("chosen_longitude")).otherwise(F.col("longitude")),
    })
    is_flagged = F.coalesce(F.col("point_class") == F.lit(FLAGGED), F.lit(False))
    extra = ["_located", "chosen_latitude", "chosen_longitude"]
    kept = out.filter(~is_flagged).drop(*extra)
    dropped = out.filter(is_flagged).drop(*extra)
    return CleanedPositions(rows=kept, dropped=dropped, flagged=flagged_points(rows, threshold_m, keys, summary, history),
                            audit=snap_audit(rows, threshold_m, keys, summary),
                            summary=cleaning_summary_from(rows, summary))


def cleaning_summary_from(rows: DataFrame, summary: DataFrame) -> DataFrame:
    row_counts = rows.agg(F.count_if(C.located()).alias("with"), F.count_if(~C.located()).alias("without"))
    per_class = summary.agg(*[
        F.count_if(F.col("point_class") == c).alias(f"{n}_points") for c, n in
        [(UNIQUE, "unique"), (CORRECTED, "corrected"), (FLAGGED, "flagged")]
    ], *[
        F.coalesce(F.sum(F.when(F.col("point_class") == c, F.col("row_count"))), F.lit(0)).alias(f"{n}_rows")
        for c, n in [(UNIQUE, "unique"), (CORRECTED, "corrected"), (FLAGGED, "flagged")]
    ])
    metrics = ["rows_with_coordinates", "rows_without_coordinates", "unique_points", "unique_rows",
               "corrected_points", "corrected_rows", "flagged_points", "flagged_rows"]
    one = row_counts.withColumnsRenamed({"with": "rows_with_coordinates", "without": "rows_without_coordinates"})
    wide = _one_row_join(one, per_class)
    stack = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in metrics)
    return wide.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)")


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Joins two single-row aggregates side by side on a constant key."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def cleaning_summary(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY) -> DataFrame:
    rows = _with_coords(df)
    return cleaning_summary_from(rows, point_summary(rows, keys, threshold_m))


# ---------------------------------------------------------------- grid cells


def cell_columns(precision: float = 1e-4) -> dict[str, Column]:
    """Floored grid cell of a position, in double precision."""
    factor = 10.0 ** int(-math.log10(precision))
    return {"cell_lat": F.floor(F.col("latitude") * F.lit(factor)).cast("bigint"),
            "cell_lon": F.floor(F.col("longitude") * F.lit(factor)).cast("bigint")}


CELL = ["unit", "site", "cell_lat", "cell_lon"]


def cell_places(df: DataFrame, precision: float = 1e-4) -> DataFrame:
    """Each point name's distinct positions and years within a grid cell, with their rows (`n`)."""
    return (located_rows(df).filter(F.col("unit").isNotNull() & F.col("site").isNotNull())
            .groupBy("unit", "site", "point_name", "year", "latitude", "longitude").agg(F.count("*").alias("n"))
            .withColumns(cell_columns(precision)))


def cell_targets(places: DataFrame) -> DataFrame:
    """Per cell: distinct names, row counts and the target (latest year, then name, latitude, longitude).

    Two aggregation levels, (cell, name) then cell, so no cell is ever
    materialised as a list of rows.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    per_name = places.groupBy(*CELL, "point_name").agg(
        F.sum("n").alias("n"),
        F.min_by(F.struct(F.col("year").alias("yr"), lat.alias("la"), lon.alias("lo")),
                 F.struct((-F.col("year")).alias("ny"), lat, lon)).alias("best"))
    return per_name.groupBy(*CELL).agg(
        F.count("*").cast("int").alias("name_count"),
        F.sum("n").alias("row_count"),
        F.array_sort(F.collect_list("point_name")).alias("names"),
        F.min_by(F.struct(F.col("point_name").alias("name"), F.col("best.la").alias("la"),
                          F.col("best.lo").alias("lo"), F.col("best.yr").alias("yr"), F.col("n").alias("n")),
                 F.struct((-F.col("best.yr")).alias("ny"), F.col("point_name"), F.col("best.la"),
                          F.col("best.lo"))).alias("target"),
    )


def _conflict_targets(places: DataFrame) -> DataFrame:
    return cell_targets(places).filter(F.col("name_count") > 1)


def name_conflicts(df: DataFrame, precision: float = 1e-4) -> DataFrame:
    return _conflict_targets(cell_places(df, precision)).select(*CELL, "name_count", "row_count")


def name_audit(df: DataFrame, precision: float = 1e-4) -> DataFrame:
    """Each conflict cell's old names, its new name and position, and the rows renamed."""
    return _audit(_conflict_targets(cell_places(df, precision)))


def _audit(t: DataFrame) -> DataFrame:
    return t.select(
        *CELL,
        F.filter("names", lambda n: n != F.col("target.name")).alias("old_names"),
        F.col("target.name").alias("new_name"), F.col("target.la").alias("latitude"),
        F.col("target.lo").alias("longitude"), F.col("target.yr").alias("year"),
        (F.col("row_count") - F.col("target.n")).alias("rows_renamed"),
    )


@dataclass
class UnifiedNames:
    rows: DataFrame
    audit: DataFrame
    cross_site: DataFrame


def unify_point_names(df: DataFrame, precision: float = 1e-4) -> UnifiedNames:
    """Gives every row of a conflict cell the name and position of the cell's most recent point."""
    rows = _with_coords(df).withColumns(cell_columns(precision))
    places = staged(cell_places(df, precision), "cell_places")
    targets = staged(_conflict_targets(places), "cell_targets")
    t = (targets
         .select(*[F.col(c).alias(f"_t_{c}") for c in CELL], F.col("target.name").alias("_t_name"),
                 F.col("target.la").alias("_t_lat"), F.col("target.lo").alias("_t_lon")))
    t = sent_if_small(t)
    cond = None
    for c in CELL:
        e = rows[c] == t[f"_t_{c}"]
        cond = e if cond is None else cond & e
    joined = rows.join(t, cond, "left")
    hit = F.col("_t_name").isNotNull()
    out = joined.withColumns({
        "renamed": F.coalesce(hit & (F.col("point_name") != F.col("_t_name")), F.lit(False)),
        "point_name": F.when(hit, F.col("_t_name")).otherwise(F.col("point_name")),
        "latitude": F.when(hit, F.col("_t_lat")).otherwise(F.col("latitude")),
        "longitude": F.when(hit, F.col("_t_lon")).otherwise(F.col("longitude")),
    }).drop(*[f"_t_{c}" for c in CELL], "_t_name", "_t_lat", "_t_lon", "cell_lat", "cell_lon")
    return UnifiedNames(rows=out, audit=_audit(targets), cross_site=_shared_cells(places))


def cross_site_conflicts(df: DataFrame, precision: float = 1e-4) -> DataFrame:
    """Grid cells shared by more than one (unit, site), for manual review."""
    return _shared_cells(cell_places(df, precision))


def _shared_cells(places: DataFrame) -> DataFrame:
    per_site = places.groupBy("cell_lat", "cell_lon", "unit", "site").agg(F.sum("n").alias("n"))
    return (per_site.groupBy("cell_lat", "cell_lon").agg(
        F.count("*").cast("int").alias("site_count"),
        F.array_sort(F.collect_list(F.concat_ws(" / ", "unit", "site"))).alias("sites"),
        F.sum("n").alias("row_count"))
        .filter(F.col("site_count") > 1))


# ---------------------------------------------------------------- radius joins


def _cube(x: Column, side: float) -> Column:
    return F.floor(x / F.lit(side)).cast("bigint")


def _with_cube(df: DataFrame, side: float, xyz: tuple[Column, Column, Column]) -> DataFrame:
    return df.withColumns({"_cx": _cube(xyz[0], side), "_cy": _cube(xyz[1], side), "_cz": _cube(xyz[2], side)})


def _neighbour_cubes(df: DataFrame) -> DataFrame:
    """Each row repeated for its 27 neighbouring cubes (its own included)."""
    offs = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (df.withColumn("_dx", F.explode(offs)).withColumn("_dy", F.explode(offs)).withColumn("_dz", F.explode(offs))
            .withColumns({"_cx": F.col("_cx") + F.col("_dx"), "_cy": F.col("_cy") + F.col("_dy"),
                          "_cz": F.col("_cz") + F.col("_dz")})
            .drop("_dx", "_dy", "_dz"))


def latest_positions(df: DataFrame, keys: list[str] = POINT_KEY) -> DataFrame:
    """Each located point's position in its greatest year (ties to smallest latitude, longitude) and that year."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (located_rows(df).groupBy(*keys).agg(
        F.min_by(F.struct(lat.alias("la"), lon.alias("lo"), F.col("year").alias("yr")),
                 F.struct((-F.col("year")).alias("ny"), lat, lon)).alias("_p"))
        .select(*keys, F.col("_p.la").alias("latitude"), F.col("_p.lo").alias("longitude"),
                F.col("_p.yr").alias("year")))


def pairs_within(points: DataFrame, radius_m: float, group: list[str], keys: list[str] = POINT_KEY) -> DataFrame:
    """All ordered pairs (a, b) of points within radius_m metres (geodesic), a == b included.

    Pairs are found by an equi-join on Earth-centred cube cells (side just
    above the radius) plus the `group` columns, never by a cross join.
    """
    side = radius_m * 1.01 + 1.0
    xyz = geo.ecef(F.col("latitude"), F.col("longitude"))
    base = _with_cube(points.filter(geo.valid_latitude(F.col("latitude"))), side, xyz)
    a = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    b = _neighbour_cubes(base).select(*[F.col(c).alias(f"b_{c}") for c in base.columns])
    cond = (F.col("a__cx") == F.col("b__cx")) & (F.col("a__cy") == F.col("b__cy")) & (F.col("a__cz") == F.col("b__cz"))
    for g in group:
        cond = cond & (F.col(f"a_{g}") == F.col(f"b_{g}"))
    pairs = a.join(b, cond)
    d = geo.geodesic_m(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    return pairs.withColumn("distance_m", d).filter(F.col("distance_m") <= F.lit(radius_m)).drop(
        "a__cx", "a__cy", "a__cz", "b__cx", "b__cy", "b__cz")


def unify_names_within_radius(df: DataFrame, radius_m: float = 100.0, keys: list[str] = POINT_KEY) -> DataFrame:
    """Gives each point the name of the most recently used point within the radius in its unit and site.

    One hop only: the name is taken from a direct neighbour, never chained.
    """
    pts = latest_positions(df, keys)
    pairs = pairs_within(pts, radius_m, ["unit", "site"], keys)
    best = pairs.groupBy(*[f"a_{k}" for k in keys]).agg(
        F.min_by(F.col("b_point_name"), F.struct((-F.col("b_year")).alias("ny"), F.col("b_point_name"))).alias(
            "new_point_name"))
    near = best.select(*[F.col(f"a_{k}").alias(k) for k in keys], "new_point_name")
    alone = pts.filter(~geo.valid_latitude(F.col("latitude")))  # no distance to any point, so the name stays
    return near.unionByName(alone.select(*keys, F.col("point_name").alias("new_point_name")))


def point_proximity_clusters(df: DataFrame, radius_m: float = 100.0, keys: list[str] = POINT_KEY) -> DataFrame:
    """Connected groups of points linked by chains of neighbours within the radius.

    A point beyond the poles has no neighbours and is a cluster of its own.
    """
    pts = staged(proximity_groups(latest_positions(df, keys), radius_m), "clustered_points")
    clusters = pts.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count("*").cast("int").alias("cluster_size"), F.min("point_name").alias("cluster_first"))
    return pts.join(clusters, "cluster", "left").select(
        *keys, F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.when(F.col("cluster").isNull(), F.col("point_name")).otherwise(F.col("cluster_first")).alias("cluster_first"))


def split_moved_points(df: DataFrame, radius_m: float = 100.0, keys: list[str] = POINT_KEY) -> DataFrame:
    """Gives earlier positions far from a point's latest position a new name with a letter suffix.

    Far positions are ordered by their latest year (descending), then latitude
    and longitude, and take the first suffixes `_a`, `_b`, ... whose names no
    point of the same unit, subunit and site already uses.
    """
    hist = position_history(df, keys)
    latest = latest_positions(df, keys).select(*keys, F.col("latitude").alias("_la"), F.col("longitude").alias("_lo"))
    h = _join_null_safe(hist, latest, keys)
    dist = geo.geodesic_m(F.col("latitude"), F.col("longitude"), F.col("_la"), F.col("_lo"))
    h = h.withColumn("_far", F.coalesce(dist > F.lit(radius_m), ~geo.valid_latitude(F.col("latitude"))))
    far = h.filter(F.col("_far"))
    w = Window.partitionBy(*keys).orderBy(F.col("last_year").desc(), "latitude", "longitude")
    far = far.withColumn("_rank", F.row_number().over(w))
    site = ["unit", "subunit", "site"]
    used = located_rows(df).select(*keys).union(_with_coords(df).select(*keys)).distinct().select(
        *site, F.col("point_name").alias("_used"))
    n_far = far.groupBy(*keys).agg(F.count("*").alias("_n"))
    # Each used name of the form base + suffix can block one candidate, so n_far + blockers candidates suffice.
    blockers = used.withColumn("_base", F.regexp_extract("_used", r"^(.*)_[a-z]+$", 1)).filter(F.col("_base") != "")
    nb = blockers.groupBy(*site, "_base").agg(F.count("*").alias("_nb"))
    nbj = prefixed(nb.withColumnRenamed("_base", "point_name"), keys, "_b_")
    cnt = n_far.join(nbj, null_safe_on(n_far, nbj, keys, "_b_"), "left").select(
        *keys, (F.col("_n") + F.coalesce(F.col("_nb"), F.lit(0))).alias("_m"))
    cands = cnt.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_m") - 1))).withColumn(
        "_name", F.concat(F.col("point_name"), F.lit("_"), _letters(F.col("_i"))))
    uj = prefixed(used.withColumnRenamed("_used", "_name"), site + ["_name"], "_u_")
    free = cands.join(uj, null_safe_on(cands, uj, site + ["_name"], "_u_"), "left_anti")
    free = free.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_i")))
    fj = prefixed(free.select(*keys, "_rank", "_name"), keys + ["_rank"], "_f_")
    named = far.join(fj, null_safe_on(far, fj, keys + ["_rank"], "_f_"), "left").select(
        *keys, "latitude", "longitude", F.col("_name").alias("new_point_name"))
    near = h.filter(~F.col("_far")).select(*keys, "latitude", "longitude", F.col("point_name").alias("new_point_name"))
    return named.unionByName(near)


def _letters(i: Column) -> Column:
    """Bijective base-26 letters: 0 -> a, 25 -> z, 26 -> aa, ..."""
    name, shorter = F.lit(None).cast("string"), [0]
    for size in range(1, 8):  # seven letters name every int
        shorter.append(shorter[-1] + 26**size)
    for size in range(7, 0, -1):
        rest = i.cast("long") - shorter[size - 1]
        digits = [F.char(F.floor(rest / 26**place) % 26 + 97) for place in reversed(range(size))]
        name = F.when(i < shorter[size], F.concat(*digits)).otherwise(name)
    return name


# ---------------------------------------------------------------- nearest neighbours


def nearest_points(df: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, keys: list[str] = POINT_KEY,
                   first_side_m: float = 250.0, growth: float = 8.0) -> DataFrame:
    """For each position of a flagged point, the nearest other recorded point position.

    Great-circle distance on the mean sphere, no distance limit. A candidate
    with the same point key within 1e-5 degrees on both axes is the query
    itself and is skipped. Queries are matched to candidates in the 27 cube
    cells around them; a query is resolved once its best candidate lies
    within the cell side, and the rest are retried with a wider cell.
    """
    history = staged(position_history(df, keys), "positions")
    flagged = point_summary(df, keys, threshold_m, history).filter(F.col("point_class") == FLAGGED).select(*keys)
    positions = history.select(*keys, "latitude", "longitude")
    queries, cands = _semi_null_safe(positions, flagged, keys), positions
    q = staged(queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns]), "unresolved")
    c_all = cands.select(*[F.col(c).alias(f"c_{c}") for c in cands.columns])
    xyz_q = geo.sphere_xyz(F.col("q_latitude"), F.col("q_longitude"))
    xyz_c = geo.sphere_xyz(F.col("c_latitude"), F.col("c_longitude"))
    qk = [f"q_{k}" for k in keys] + ["q_latitude", "q_longitude"]
    resolved = []
    side = first_side_m
    while True:
        final = side >= 2.0 * MEAN_EARTH_RADIUS_M
        qc = _neighbour_cubes(_with_cube(q, side, xyz_q))
        cc = _with_cube(c_all, side, xyz_c)
        pairs = qc.join(cc, ["_cx", "_cy", "_cz"])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(f"q_{k}").eqNullSafe(F.col(f"c_{k}"))
        itself = same & (F.abs(F.col("q_latitude") - F.col("c_latitude")) <= 1e-5) & (
            F.abs(F.col("q_longitude") - F.col("c_longitude")) <= 1e-5)
        pairs = pairs.filter(~itself).withColumn(
            "_d", geo.great_circle_m(F.col("q_latitude"), F.col("q_longitude"), F.col("c_latitude"),
                                     F.col("c_longitude")))
        best = pairs.groupBy(*qk).agg(F.min_by(
            F.struct(*[F.col(f"c_{k}").alias(f"nearest_{k}") for k in keys],
                     F.col("c_latitude").alias("nearest_latitude"), F.col("c_longitude").alias("nearest_longitude"),
                     F.col("_d").alias("d")),
            F.struct(F.col("_d"), F.col("c_unit"), F.col("c_site"), F.col("c_point_name"), F.col("c_latitude"),
                     F.col("c_longitude"))).alias("_b"))
        reach = geo.chord_to_arc(F.lit(side))
        ok = staged(best.filter(F.lit(final) | (F.col("_b.d") <= reach)), "nearest")
        resolved.append(ok)
        if final:
            break
        okj = ok.select(*[F.col(c).alias(f"_o_{c}") for c in qk])
        q = staged(q.join(okj, null_safe_on(q, okj, qk, "_o_"), "left_anti"), "unresolved")
        if q.isEmpty():
            break
        side = min(side * growth, 2.0 * MEAN_EARTH_RADIUS_M)
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    return out.select(*[F.col(f"q_{k}").alias(k) for k in keys], F.col("q_latitude").alias("latitude"),
                      F.col("q_longitude").alias("longitude"),
                      *[F.col(f"_b.nearest_{k}").alias(f"nearest_{k}") for k in keys],
                      F.col("_b.nearest_latitude").alias("nearest_latitude"),
                      F.col("_b.nearest_longitude").alias("nearest_longitude"),
                      F.round(F.col("_b.d"), 1).alias("distance_m"))
