"""Groups of places linked by chains of neighbours, however dense a place or long a chain is.

Places fall into cubes so small that all places of a cube are neighbours. Only whole
cubes are then linked. For two cubes one close pair is enough, and it is first looked for
where the cubes face each other, so the places of two dense cubes are never all compared.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ornispark.functions import geo
from ornispark.sources.tables import staged

AXES = ("x", "y", "z")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes joined by a chain of links share their root.

    In each round every node joins its neighbour of lowest rank and the links between joined nodes
    vanish. Ranks are drawn anew each round, so about the same share of nodes goes each time and
    the rounds grow with the logarithm of the longest chain.
    """
    joined, left = [], staged(links, "links")
    while not left.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(joined))).alias("rank"), F.col(node).alias("node"))
        both = left.select("a", "b").union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("lowest"))
        joined.append(staged(lowest.select(F.col("a").alias("node"), F.least("lowest", rank("a"))["node"].alias("root")), "joined"))
        ends = [joined[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        left = staged(left.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root").select(
            F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = staged(joined.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "roots")
    return roots


def _gap2(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """Squared distance between two ranges of one axis."""
    return F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0)) ** 2


def _beside(place: str, box: str) -> Column:
    """Squared distance from a place to a box."""
    return sum(_gap2(F.col(place)[c], F.col(place)[c], F.col(box)[f"low_{c}"], F.col(box)[f"high_{c}"]) for c in AXES)


def _apart2(a: Column, b: Column) -> Column:
    return sum((a[c] - b[c]) ** 2 for c in AXES)


def linked_cubes(places: DataFrame, radius_m: float) -> DataFrame:
    """Pairs (a, b) of cubes that hold places within the radius of each other; `places` has (cube, place)."""
    reach2 = (geo.chord_for_arc(radius_m) * (1 + 1e-9)) ** 2
    near = lambda a, b: geo.chord_to_arc(F.sqrt(_apart2(a, b))) <= radius_m
    boxes = staged(places.groupBy("cube").agg(F.struct(*[
        f(F.col("place")[c]).alias(f"{name}_{c}") for c in AXES for f, name in ((F.min, "low"), (F.max, "high"))]).alias("box")), "boxes")
    # Two cubes apart on an axis is the most that the radius can span; each pair is formed once.
    steps = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, AXES)]) for step in steps]))
    beside = F.struct(*[(F.col("a")[c] + F.col("step")[c]).alias(c) for c in AXES])
    pairs = boxes.select(F.col("cube").alias("a"), F.col("box").alias("a_box"), step.alias("step")).withColumn("b", beside).drop("step").join(
        boxes.select(F.col("cube").alias("b"), F.col("box").alias("b_box")), "b")
    pairs = staged(pairs.where(sum(_gap2(*[F.col(f"{side}_box")[f"{end}_{c}"] for side in "ab" for end in ("low", "high")]) for c in AXES) <= reach2), "cube_pairs")

    in_a = places.select(F.col("cube").alias("a"), F.col("place").alias("p"))
    in_b = places.select(F.col("cube").alias("b"), F.col("place").alias("q"))
    facing = pairs.join(in_a, "a").groupBy("a", "b").agg(F.min_by("p", F.struct(_beside("p", "b_box"), "p")).alias("p"))
    tried = staged(facing.join(in_b, "b").groupBy("a", "b").agg(F.max(near(F.col("p"), F.col("q"))).alias("linked")), "tried_pairs")
    unclear = pairs.join(tried.where("NOT linked"), ["a", "b"])
    rest = unclear.join(in_a, "a").where(_beside("p", "b_box") <= reach2).join(in_b, "b").where(_beside("q", "a_box") <= reach2)
    return tried.where("linked").select("a", "b").union(rest.where(near(F.col("p"), F.col("q"))).select("a", "b").distinct())


def proximity_groups(points: DataFrame, radius_m: float) -> DataFrame:
    """The points with `cluster`, equal for points linked by chains of neighbours within the radius.

    A latitude beyond +-90 has no neighbours; such a point's cluster is null.
    """
    side = max(geo.chord_for_arc(radius_m) / 3 ** 0.5 * (1 - 1e-9), 0.001)  # positions differ by centimetres at least
    place = F.struct(*[v.alias(c) for v, c in zip(geo.ecef(F.col("latitude"), F.col("longitude")), AXES)])
    cube = F.struct(*[F.floor(F.col("place")[c] / side).alias(c) for c in AXES])
    placed = staged(points.withColumn("place", F.when(geo.valid_latitude(F.col("latitude")), place)).withColumn(
        "cube", F.when(F.col("place").isNotNull(), cube)), "placed_points")
    groups = connected_groups(linked_cubes(placed.where("cube IS NOT NULL").select("cube", "place").distinct(), radius_m))
    return placed.join(groups.withColumnRenamed("node", "cube"), "cube", "left").withColumn(
        "cluster", F.coalesce("root", "cube")).drop("root", "cube", "place")
