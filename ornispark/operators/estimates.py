"""Estimates from survey counts: density, trends, design effects and community change.

All start from the same counts: each record once, its species resolved, records with a
negative distance band left out where an estimate would be distorted by them. The survey is
reduced to totals by species, unit and year or visit first; likelihoods are then solved on
these few numbers, one small equation a row, by halving an interval inside the plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.analytics import (
    species_counts_by_unit_year,
    survey_effort,
    unique_records,
    visit_key,
    with_visit_date,
)
from ornispark.operators.taxonomy import resolve_species
from ornispark.operators.traits import matched_traits
from ornispark.schema import BANDS, POINT_KEY, THREATENED_CODES

DESIGN_FACTORS = ["agriculture", "settlements", "dunes", "land_use"]
#: Squared limits of the inner distance bands, in square metres.
BAND_LIMITS = [0.0, 20.0**2, 100.0**2, 250.0**2]
HALVINGS = 100


def counted_records(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Each record of a resolved species once, without those that have a negative band."""
    negative = F.greatest(*[F.coalesce(F.col(band) < 0, F.lit(False)).cast("int") for band in BANDS]) == 1
    return resolve_species(unique_records(survey).filter(~negative), taxa)


def root_of(falling: Callable[[Column], Column], low: float, high: float) -> Column:
    """Where a falling function of one number crosses zero between `low` and `high`."""

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        above = falling(middle) > 0
        return F.struct(F.when(above, middle).otherwise(span["low"]).alias("low"), F.when(above, span["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda span: (span["low"] + span["high"]) / 2)


def _mean_square(rate: Column, low: float, high: float) -> Column:
    """The mean squared distance of detected birds between two squared distances, if detection falls by `rate`."""
    x, width = rate * (high - low), high - low
    return F.when(x < 1e-3, low + width * (0.5 - x / 12 + x * x * x / 720)).otherwise(low + 1 / rate - width / F.expm1(x))


def detection_rate(inner: list[Column]) -> Column:
    """The most likely t of a detection probability exp(-t r^2), from the birds in the three inner bands.

    Zero where birds don't thin out with distance; null if all are in the first band, since then no t is most likely.
    """
    total = sum(inner[1:], inner[0])

    def score(rate: Column) -> Column:
        seen = sum((count * _mean_square(rate, low, high) for count, low, high in zip(inner, BAND_LIMITS, BAND_LIMITS[1:])), F.lit(0.0))
        return total * _mean_square(rate, BAND_LIMITS[0], BAND_LIMITS[-1]) - seen

    return F.when(total > inner[0], F.when(score(F.lit(0.0)) <= 0, F.lit(0.0)).otherwise(root_of(score, 0.0, 1.0)))


def species_density(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Birds per hectare and visit for each unit and species, corrected for those overlooked farther away.

    One detection rate is estimated for each species over all units.
    """
    bands = [F.sum(F.coalesce(F.col(band), F.lit(0))).cast("bigint").alias(band) for band in BANDS[:3]]
    totals = counted_records(survey, taxa).groupBy("unit", "species_code").agg(*bands)
    species = totals.groupBy("species_code").agg(*[F.sum(band).alias(band) for band in BANDS[:3]])
    rate, reach = F.col("rate"), BAND_LIMITS[-1]
    area = F.when(rate * reach < 1e-9, F.pi() * reach).otherwise(-F.pi() * F.expm1(-rate * reach) / rate) / 10_000
    species = species.select("species_code", detection_rate([F.col(band) for band in BANDS[:3]]).alias("rate")).select("species_code", area.alias("effective_area_ha"))
    visits = with_visit_date(survey).groupBy("unit").agg(F.count_distinct(visit_key()).alias("visits"))
    found = totals.withColumn("individuals", sum((F.col(band) for band in BANDS[1:3]), F.col(BANDS[0]))).filter("individuals > 0")
    return found.join(species, "species_code").join(visits, "unit").select(
        "unit", "species_code", "individuals", "visits", "effective_area_ha", (F.col("individuals") / (F.col("visits") * F.col("effective_area_ha"))).alias("density_per_ha"))


def yearly_rate(years: Column) -> Column:
    """The most likely b of counts with mean visits * exp(a + b * year); `years` holds (year, visits, count) in order.

    At the most likely b the mean year of the birds equals that of the expected counts. Null
    where no b is most likely: no birds, or all of them in the first or all in the last year.
    """
    total = F.aggregate(years, F.lit(0.0), lambda sum_, y: sum_ + y["count"])
    first, last = years[0], F.element_at(years, -1)
    mean = F.aggregate(years, F.lit(0.0), lambda sum_, y: sum_ + y["count"] * (y["year"] - first["year"])) / total

    def too_early(rate: Column) -> Column:
        origin = F.when(rate > 0, last["year"]).otherwise(first["year"])  # keeps all exponents below zero
        weight = lambda y: y["visits"] * F.exp(rate * (y["year"] - origin))
        sums = F.aggregate(years, F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("late")), lambda s, y: F.struct(
            (s["all"] + weight(y)).alias("all"), (s["late"] + weight(y) * (y["year"] - first["year"])).alias("late")))
        return mean - sums["late"] / sums["all"]

    fits = (total > 0) & (first["count"] < total) & (last["count"] < total)
    return F.when(fits, root_of(too_early, -50.0, 50.0))


def species_trend(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """The yearly factor by which each species' counts per visit change in each unit, over all survey years."""
    counts = counted_records(survey, taxa).groupBy("unit", "species_code", "year").agg(F.sum(C.individuals()).cast("bigint").alias("n"))
    species = counts.groupBy("unit", "species_code").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts"), F.sum("n").alias("individuals"))
    effort = survey_effort(survey).groupBy("unit").agg(F.sort_array(F.collect_list(F.struct("year", "visits"))).alias("effort"))
    years = F.transform("effort", lambda y: F.struct(y["year"].alias("year"), y["visits"].alias("visits"), F.coalesce(F.try_element_at("counts", y["year"]), F.lit(0)).alias("count")))
    return species.join(effort, "unit").withColumn("years", years).select(
        "unit", "species_code", F.size("effort").alias("survey_years"), "individuals", F.exp(yearly_rate(F.col("years"))).alias("yearly_factor"))


def design_factor_effect(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """Birds of each species per visit, for each level of the sampling-design factors in each unit.

    A species that the unit has, but not at some level, has a row with 0 there.
    """
    factor = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("level")) for name in DESIGN_FACTORS]))
    levelled = lambda rows: rows.select("*", factor.alias("f")).select("*", "f.*").filter(F.col("level").isNotNull())
    group = ["unit", "factor", "level"]
    records = unique_records(survey)
    visits = levelled(with_visit_date(records)).groupBy(*group).agg(F.count_distinct(visit_key()).alias("visits"))
    resolved = resolve_species(records, taxa)
    counted = levelled(resolved).groupBy(*group, "species_code").agg(F.sum(C.individuals()).cast("bigint").alias("n"))
    every = visits.join(resolved.select("unit", "species_code").distinct(), "unit")
    individuals = F.coalesce("n", F.lit(0)).cast("bigint")
    return every.join(counted, [*group, "species_code"], "left").select(
        *group, "species_code", "visits", individuals.alias("individuals"), (individuals / F.col("visits")).alias("mean_per_visit"))


def site_community_change(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """How far each site's species and their numbers per visit differ from its previous survey year: 0 alike, 1 nothing in common."""
    site = F.struct("unit", "subunit", "site").alias("place")  # a struct, since subunits may be null
    visits = with_visit_date(survey).groupBy(site, "year").agg(F.count_distinct(visit_key()).alias("visits"))
    years = visits.withColumn("prev_year", F.lag("year").over(Window.partitionBy("place").orderBy("year")))
    counts = counted_records(survey, taxa).groupBy(site, "year", "species_code").agg(F.sum(C.individuals()).alias("n"))
    rates = counts.join(visits, ["place", "year"]).select("place", "year", "species_code", (F.col("n") / F.col("visits")).alias("rate"))
    pairs = years.filter(F.col("prev_year").isNotNull()).select("place", "year", "prev_year")
    now = rates.join(pairs, ["place", "year"]).select("place", "year", "species_code", F.col("rate").alias("now"), F.lit(0.0).alias("then"))
    then = rates.withColumnRenamed("year", "prev_year").join(pairs, ["place", "prev_year"]).select("place", "year", "species_code", F.lit(0.0).alias("now"), F.col("rate").alias("then"))
    both = now.unionByName(then).groupBy("place", "year", "species_code").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    change = both.groupBy("place", "year").agg(
        F.sum(F.abs(F.col("now") - F.col("then"))).alias("apart"), F.sum(F.col("now") + F.col("then")).alias("all"),
        F.count_if((F.col("now") > 0) & (F.col("then") == 0)).alias("gained"), F.count_if((F.col("then") > 0) & (F.col("now") == 0)).alias("lost"))
    return pairs.join(change, ["place", "year"], "left").select(
        "place.*", "year", "prev_year", F.when(F.col("all") > 0, F.col("apart") / F.col("all")).alias("dissimilarity"),
        F.coalesce("gained", F.lit(0)).alias("species_gained"), F.coalesce("lost", F.lit(0)).alias("species_lost"))


def unit_year_report(survey: DataFrame, taxa: DataFrame, traits: DataFrame) -> DataFrame:
    """Each unit's yearly report: effort, birds, threatened species, and species new or missing since earlier surveys."""
    counts = species_counts_by_unit_year(survey, taxa)
    birds = counts.groupBy("unit", "year").agg(F.sum("individuals").alias("individuals"), F.array_sort(F.collect_set("species_code")).alias("codes"))
    threatened = matched_traits(traits, taxa).filter(F.col("conservation_code_il2018").isin(*THREATENED_CODES)).select("species_code").distinct()
    at_risk = counts.join(threatened, "species_code").groupBy("unit", "year").agg(F.array_sort(F.collect_set("species_code")).alias("at_risk"))
    by_year = Window.partitionBy("unit").orderBy("year")  # a unit's survey years, each with its species
    none = F.array().cast("array<string>")
    rows = (survey_effort(survey).join(birds, ["unit", "year"], "left").join(at_risk, ["unit", "year"], "left")
            .withColumn("codes", F.coalesce("codes", none))
            .withColumn("before", F.flatten(F.collect_list("codes").over(by_year.rowsBetween(Window.unboundedPreceding, -1))))
            .withColumn("previous", F.lag("codes").over(by_year)))
    later = F.col("previous").isNotNull()
    return rows.select("unit", "year", "visits", "observers", "records", F.coalesce("individuals", F.lit(0)).alias("individuals"), F.size("codes").cast("bigint").alias("species"),
                       F.coalesce("at_risk", none).alias("threatened_species"), F.when(later, F.array_except("codes", "before")).alias("new_species"),
                       F.when(later, F.array_except("previous", "codes")).alias("missing_species"))
