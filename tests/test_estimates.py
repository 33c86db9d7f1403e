"""Estimates and range maps against plain numeric optima and brute force, on made-up surveys."""

import math
import random

import numpy as np
import pytest

from ornispark.operators import estimates, ranges
from ornispark.schema import BANDS

TAXA = "species_code string, scientific_name string, release_year int"
SURVEY = ("record_id string, unit string, subunit string, site string, point_name string, campaign string, season string, year int, date string, monitors_name string, "
          "sci_name string, rad_0_20 int, rad_20_100 int, rad_100_250 int, rad_over_250 int, lat string, lon string, agriculture string, settlements string, dunes string, land_use string")


@pytest.fixture
def survey(spark):
    """A survey from dictionaries; fields that aren't given are null, but for the place."""

    def make(rows):
        names = [field.split()[0] for field in SURVEY.split(", ")]
        common = {"unit": "U", "site": "S", "point_name": "P", "campaign": "T1"}
        return spark.createDataFrame([tuple({"record_id": str(i), **common, **row}.get(name) for name in names) for i, row in enumerate(rows)], SURVEY)

    return make


@pytest.fixture
def taxa(spark):
    return spark.createDataFrame([(f"s{i}", f"Species {i}", 2024) for i in range(60)], TAXA)


def likelihood(rate, counts):
    """The probability of each band under exp(-rate r^2), as a sum of logarithms."""
    limits = np.array([0, 400, 10_000, 62_500.0])
    share = np.diff(limits) / limits[-1] if rate == 0 else -np.diff(np.exp(-rate * limits)) / -math.expm1(-rate * limits[-1])
    return sum(n * math.log(max(p, 1e-300)) for n, p in zip(counts, share) if n)


def test_density_is_at_the_likelihoods_highest_point(survey, taxa):
    cases = [(5, 40, 60), (1, 0, 0), (3, 90, 7), (0, 2, 0), (0, 0, 4), (900, 1, 0), (1, 24, 131), (0, 1, 50), (50, 0, 1), (7, 0, 0)]
    rows = [{"sci_name": f"Species {i}", "year": 2012, "date": "2012-04-01", **dict(zip(BANDS, case))} for i, case in enumerate(cases)]
    rows.append({"sci_name": "Species 0", "year": 2012, "date": "2012-04-02", "rad_0_20": -1, "rad_20_100": 500})  # a negative band: left out, but a visit
    found = {row["species_code"]: row for row in estimates.species_density(survey(rows), taxa).collect()}
    rates = np.concatenate([[0], np.geomspace(1e-9, 0.2, 20_000)])
    for i, case in enumerate(cases):
        row = found[f"s{i}"]
        assert (row["individuals"], row["visits"]) == (sum(case), 2)
        if sum(case[1:]) == 0:
            assert row["effective_area_ha"] is None and row["density_per_ha"] is None
            continue
        best = max(rates, key=lambda rate: likelihood(rate, case))
        area = math.pi * 62_500 / 1e4 if best == 0 else -math.pi * math.expm1(-best * 62_500) / best / 1e4
        assert row["effective_area_ha"] == pytest.approx(area, rel=2e-3)
        assert row["density_per_ha"] == pytest.approx(sum(case) / 2 / row["effective_area_ha"])


def test_trend_solves_the_poisson_regression(survey, taxa):
    pick, effort = random.Random(2), {2012: 3, 2014: 1, 2015: 4, 2021: 2}
    counts = {i: {year: pick.choice([0, 0, 1, 5, 40]) for year in effort} for i in range(40)}
    counts |= {40: {2012: 9}, 41: {2021: 9}, 42: {2012: 0}, 43: {2012: 10_000, 2014: 1}, 44: {2015: 6}}
    rows = [{"year": year, "date": f"{year}-04-{visit + 1:02}"} for year, visits in effort.items() for visit in range(visits)]  # empty visits
    rows += [{"sci_name": f"Species {i}", "year": year, "date": f"{year}-04-01", "rad_20_100": n} for i, own in counts.items() for year, n in own.items()]
    found = {row["species_code"]: row for row in estimates.species_trend(survey(rows), taxa).collect()}
    for i, own in counts.items():
        row, total = found[f"s{i}"], sum(own.values())
        assert (row["survey_years"], row["individuals"]) == (4, total)
        if total == 0 or own.get(2012, 0) == total or own.get(2021, 0) == total:
            assert row["yearly_factor"] is None
            continue
        b = math.log(row["yearly_factor"])
        a = math.log(total / sum(v * math.exp(b * (y - 2016)) for y, v in effort.items()))
        expected = {y: v * math.exp(a + b * (y - 2016)) for y, v in effort.items()}
        assert sum((own.get(y, 0) - m) * (y - 2016) for y, m in expected.items()) == pytest.approx(0, abs=1e-6 * total)


def test_one_survey_year_has_no_trend(survey, taxa):
    row = estimates.species_trend(survey([{"sci_name": "Species 1", "year": 2012, "rad_0_20": 4}]), taxa).first()
    assert (row["survey_years"], row["individuals"], row["yearly_factor"]) == (1, 4, None)


def plain_hull(points):
    """Corners by definition: b follows a if all other points lie to the left of the line from a to b, or between them."""
    points = sorted(set(points))
    if len(points) < 3:
        return points
    cross = lambda o, a, b: (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    after = {}
    for a in points:
        for b in points:
            sides = [(cross(a, b, c), min(a, b) < c < max(a, b)) for c in points if c not in (a, b)]
            if a != b and all(side > 0 or side == 0 and between for side, between in sides):
                after[a] = b
    corners, at = [points[0]], after[points[0]]
    while at != points[0]:
        corners.append(at)
        at = after[at]
    return corners


def test_hull_matches_brute_force():
    pick = random.Random(3)
    for size in (1, 2, 3, 5, 8, 30):
        for span in (1, 2, 4, 50):
            for _ in range(20):
                points = [(pick.randint(0, span), pick.randint(0, span)) for _ in range(size)]
                assert [tuple(p) for p in ranges.convex_hull(np.array(points)).tolist()] == plain_hull(points)


def test_range_of_many_tasks_is_one_hull(survey, taxa):
    pick = random.Random(4)
    places = [(pick.randint(30_000_000, 30_000_040), pick.randint(34_000_000, 34_000_040)) for _ in range(400)]
    rows = [{"sci_name": "Species 1", "year": 2012, "lat": f"{y / 1e6:.6f}", "lon": f"{x / 1e6:.6f}"} for y, x in places]
    rows += [{"sci_name": "Species 1", "year": 2012, "lat": "95", "lon": "34"}, {"sci_name": "Species 1", "year": 2012, "lat": "NA", "lon": "34"}, {"sci_name": "Species 2", "year": 2012, "lat": "31.5", "lon": "-34.5"}]
    found = ranges.species_range_polygons(survey(rows).repartition(7), taxa).orderBy("species_code", "corner_no").collect()
    own = [(round(r["longitude"] * 1e6), round(r["latitude"] * 1e6)) for r in found if r["species_code"] == "s1"]
    assert own == plain_hull([(x, y) for y, x in places]) and [r["corner_no"] for r in found][:len(own)] == list(range(1, len(own) + 1))
    assert [tuple(r) for r in found if r["species_code"] == "s2"] == [("s2", 1, 31.5, -34.5)]


def test_species_absent_from_a_level_has_a_row_with_zero(survey, taxa):
    rows = [{"sci_name": "Species 1", "year": 2012, "date": "2012-04-01", "agriculture": "Near", "rad_0_20": 3}, {"year": 2012, "date": "2012-04-02", "agriculture": "Far"}]
    found = {(r["factor"], r["level"]): (r["visits"], r["individuals"], r["mean_per_visit"]) for r in estimates.design_factor_effect(survey(rows), taxa).collect()}
    assert found == {("agriculture", "Near"): (1, 3, 3.0), ("agriculture", "Far"): (1, 0, 0.0)}


def test_community_change_counts_per_visit(survey, taxa):
    rows = [{"sci_name": "Species 1", "year": 2012, "date": "2012-04-01", "rad_0_20": 4}, {"year": 2012, "date": "2012-04-02"},  # 2 a visit
            {"sci_name": "Species 1", "year": 2014, "date": "2014-04-01", "rad_0_20": 1}, {"sci_name": "Species 2", "year": 2014, "date": "2014-04-01", "rad_0_20": 1},
            {"year": 2015, "date": "2015-04-01"}, {"year": 2017, "date": "2017-04-01"}]
    found = {r["year"]: (r["prev_year"], r["dissimilarity"], r["species_gained"], r["species_lost"]) for r in estimates.site_community_change(survey(rows), taxa).collect()}
    assert found == {2014: (2012, 0.5, 1, 0), 2015: (2014, 1.0, 0, 2), 2017: (2015, None, 0, 0)}
