"""Soil water and neighbouring sites against plain loops (rows made up for the test)."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from agrolens.operators.analytics import season_water_deficit
from agrolens.operators.neighbours import nearest_sites, neighbour_rain_check


def test_water_deficit_matches_a_daily_loop(spark):
    draw = random.Random(5)
    amount = lambda most: None if draw.random() < 0.1 else Decimal(draw.randrange(most * 10**6)) / 10**6
    rows = [(m, dt.date(2019, 9, 20) + dt.timedelta(draw.randrange(260)), amount(20), amount(9))
            for m in (1, 2) for _ in range(300)]
    days = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for m, date, rain, et0 in rows:
        if not 4 <= date.month <= 9:
            days[m, date.year + (date.month > 9), date][0] += rain or 0
            days[m, date.year + (date.month > 9), date][1] += et0 or 0
    soil, expected = defaultdict(lambda: Decimal(30)), defaultdict(lambda: [Decimal(0), 0])
    for (m, season, _), (rain, et0) in sorted(days.items()):
        available = soil[m, season] + rain
        used = min(available, et0)
        soil[m, season] = min(Decimal(30), available - used)
        expected[m, season][0] += et0 - used
        expected[m, season][1] += et0 > used
    table = spark.createDataFrame(rows, "municipality_id int, date date, rain_mm decimal(18,6), et0_mm decimal(18,6)")
    found = season_water_deficit(table, capacity_mm=30)
    assert dict(found.dtypes)["deficit_mm"] == "decimal(28,6)"
    assert {(r.municipality_id, r.season): [r.deficit_mm, r.deficit_days] for r in found.collect()} == expected


def around(sites, own, k=5):
    def away(other):
        (a, b), (c, d) = (map(math.radians, sites[i]) for i in (own, other))
        h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return round(2 * math.asin(min(1, math.sqrt(h))), 12)
    return sorted((i for i in sites if i != own), key=lambda i: (away(i), i))[:k]


@pytest.mark.parametrize("n, spread", [(120, 3), (80, 180), (4, 3), (1, 3)])
def test_nearest_sites_match_all_pairs(spark, n, spread):
    draw = random.Random(n)
    sites = {i: (draw.uniform(-spread / 2, spread / 2), draw.uniform(-spread, spread)) for i in range(n)}
    if n > 10:
        sites |= {n + i: sites[3] for i in range(8)} | {n + 8: (89.0, 10.0), n + 9: (-60.0, 179.9)}
    table = spark.createDataFrame([(i, *at) for i, at in sites.items()] + [(999, None, 1.0)],
                                  "municipality_id long, latitude double, longitude double")
    found = defaultdict(set)
    for row in nearest_sites(table).collect():
        found[row.municipality_id].add(row.neighbour_id)
    assert found == {i: set(around(sites, i)) for i in sites if n > 1}


def test_rain_is_compared_with_neighbours_of_the_same_season(spark):
    sites = spark.createDataFrame([(i, 0.0, float(i)) for i in range(3)], "municipality_id long, latitude double, longitude double")
    rain = [(0, 2020, 10.0), (1, 2020, 20.0), (2, 2020, None), (0, 2021, 0.0), (1, 2021, 5.0), (2, 2022, 3.0), (7, 2020, 1.0)]
    fact = spark.createDataFrame(rain, "municipality_id int, season int, season_rain_mm double")
    assert sorted(map(tuple, neighbour_rain_check(sites, fact).collect())) == [
        (0, 2020, 10.0, 1, 20.0, 0.5), (0, 2021, 0.0, 1, 5.0, 0.0), (1, 2020, 20.0, 1, 10.0, 2.0),
        (1, 2021, 5.0, 1, 0.0, None), (2, 2022, 3.0, 0, None, None)]
