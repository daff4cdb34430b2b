"""Revisions, gaps, stale rows and earnings against plain loops over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from agrolens.operators import coverage, earnings, logged_calls
from agrolens.plans import dashboards
from tests import brute
from tests.conftest import table_dirs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    found = table_dirs(data_dir, (request.param,))
    if not found:
        pytest.skip("table folder is absent")
    return found[0]


def as_set(df, key):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:key] for r in rows}) == len(rows)
    return set(rows)


def test_each_reason_to_fetch_again(spark):
    """Attempts made up for the test: one weather site for each reason, and a complete one."""
    span = (dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    both, one = [{"time": "2020-01-01"}, {"time": "2020-01-02"}], [{"time": "2020-01-01"}] * 2
    tries = [(1, 1, True, 2, both), (2, 1, False, 0, None), (3, 1, True, 2, both), (3, 2, False, 0, None),
             (4, 1, True, 2, both), (4, 2, True, 0, []), (5, 1, True, 2, one)]
    weather = spark.createDataFrame(tries, "municipality_id int, loaded_at int, ok boolean, rows_loaded bigint, "
                                           "days array<struct<time:string>>")
    sites = spark.createDataFrame([(i,) for i in range(1, 7)], "municipality_id int")
    log = "loaded_at int, ok boolean, rows_loaded bigint"
    production = spark.createDataFrame([(2020, 7, 1, True, 3)], f"requested_year int, batch_id int, {log}")
    prices = spark.createDataFrame([], f"series_id string, {log}")
    series = spark.createDataFrame([("A",)], "series_id string")
    plan = coverage.refetch_plan(production, weather, prices, sites, series, years=(2020, 2021), dates=span)
    assert set(map(tuple, plan.collect())) == {
        ("weather", "2", "never_loaded", 1), ("weather", "3", "last_failed", 2), ("weather", "4", "no_rows", 2),
        ("weather", "5", "incomplete", 1), ("weather", "6", "never_fetched", 0),
        ("production", "2021/7", "never_fetched", 0), ("prices", "A", "never_fetched", 0)}


def revenue_of(spark, rows):
    return spark.createDataFrame(rows, "municipality_id int, crop_id int, year int, yield_kg_ha decimal(18,6), "
                                       "harvest_price_per_bag decimal(18,6), kg_per_bag int, revenue_per_ha decimal(18,2)")


def test_yield_and_price_parts_add_up(spark, root):
    from decimal import Decimal as D
    made = revenue_of(spark, [(1, 2, 2020, D(3000), D(120), 60, D(6000)), (1, 2, 2021, D(1500), D(180), 60, D(4500)),
                              (1, 2, 2023, D(1500), D(180), 60, D(4500))])
    assert list(map(tuple, earnings.revenue_change_drivers(made).collect())) == [(1, 2, 2021, -1500.0, -3750.0, 2250.0)]
    revenue = {(r.municipality_id, r.crop_id, r.year): r for r in dashboards.revenue_per_hectare(spark, root).collect()}
    found = dashboards.revenue_change_drivers(spark, root).collect()
    assert {(r.municipality_id, r.crop_id, r.year) for r in found} == {k for k in revenue if (*k[:2], k[2] - 1) in revenue}
    for r in found:
        now, before = (revenue[r.municipality_id, r.crop_id, y] for y in (r.year, r.year - 1))
        assert r.revenue_change == pytest.approx(float(now.revenue_per_ha - before.revenue_per_ha), abs=0.011)
        assert r.yield_effect + r.price_effect == pytest.approx(r.revenue_change, abs=1e-6)


def test_records_count_only_years_with_two_crops(spark, root):
    by_year = defaultdict(dict)
    for r in dashboards.revenue_per_hectare(spark, root).collect():
        by_year[r.municipality_id, r.year][r.crop_id] = r.revenue_per_ha
    earned, wins = defaultdict(list), Counter()
    for (m, _), crops in by_year.items():
        for crop, amount in crops.items() if len(crops) > 1 else ():
            earned[m, crop].append(amount)
            wins[m, crop] += amount == max(crops.values())
    expected = {(*k, len(v), wins[k], min(v)) for k, v in earned.items()}
    found = dashboards.crop_earnings_record(spark, root)
    assert as_set(found.select("municipality_id", "crop_id", "years", "wins", "worst_revenue_per_ha"), 2) == expected
    for r in found.collect():
        own = earned[r.municipality_id, r.crop_id]
        assert (r.win_share, r.mean_revenue_per_ha) == pytest.approx((r.wins / r.years, float(sum(own)) / len(own)))


def test_selling_months_follow_the_seasonal_curve(spark, root):
    curve = {(r.crop_id, r.month): r for r in dashboards.price_seasonality(spark, root).collect()}
    harvest = {int(r.crop_id): int(r.harvest_month) for r in brute.read(root, "crop_codes").itertuples()
               if r.harvest_month == r.harvest_month and r.harvest_month is not None}
    earned = defaultdict(list)
    for r in dashboards.revenue_per_hectare(spark, root).collect():
        earned[r.crop_id].append(float(r.revenue_per_ha))
    found = dashboards.revenue_seasonality(spark, root).collect()
    assert {(r.crop_id, r.month) for r in found} == {k for k in curve if k[0] in harvest}
    for r in found:
        usual = curve.get((r.crop_id, harvest[r.crop_id]))
        ratio = float(r.mean_price_per_bag) / float(usual.mean_price_per_bag) if usual and usual.mean_price_per_bag else None
        mean = sum(earned[r.crop_id]) / len(earned[r.crop_id]) if earned[r.crop_id] else None
        assert (r.price_ratio, r.harvest_revenue_per_ha) == (pytest.approx(ratio), pytest.approx(mean))
        assert r.revenue_per_ha == (None if None in (ratio, mean) else pytest.approx(ratio * mean))


def test_reasons_of_unanswered_calls(spark):
    """Calls made up for the test, one for each reason and view."""
    production = spark.createDataFrame([("Ijuí", "Soja", 2020), ("Bagé", "Milho", 2020)], "municipality string, crop string, year int")
    season = spark.createDataFrame([("Bagé", 2020)], "municipality string, season int")
    price = spark.createDataFrame([("Soja", 2020)], "crop string, year int")
    revenue = production.where("crop = 'Soja'")
    ask = [("production", '{"municipality":"iju","crop":"soja"}'), ("production", '{"municipality":"iju","crop":"milho"}'),
           ("production", '{"municipality":"xyz","crop":"abc"}'), ("production", '{"municipality":"B_g","crop":"abc"}'),
           ("season_rain", '{"municipality":"iju","season":2020}'), ("season_rain", '{"municipality":"bag","season":1999}'),
           ("prices", '{"crop":"milho","first_year":2000,"last_year":2030}'),
           ("prices", '{"crop":"","first_year":2000,"last_year":2001}'), ("prices", '{"crop":1}'),
           ("revenue_per_hectare", '{"municipality":"bag","crop":"soja","year":2020}'),
           ("revenue_per_hectare", '{"municipality":"iju","crop":"soja","year":2021}'),
           ("revenue_per_hectare", '{"municipality":"iju","crop":"soja","year":2022}')]
    calls = logged_calls.parse_calls(spark.createDataFrame([(i, *a) for i, a in enumerate(ask)], "event_id long, tool string, arguments string"))
    views = production, season, price, revenue
    found = logged_calls.explain_unanswered(calls, logged_calls.count_results(calls, *views), *views)
    assert set(map(tuple, found.collect())) == {
        ("production", "iju", "milho", "no_data", 1), ("production", "xyz", "abc", "unknown_municipality", 1),
        ("production", "B_g", "abc", "unknown_crop", 1), ("season_rain", "iju", None, "unknown_municipality", 1),
        ("season_rain", "bag", None, "no_data", 1), ("prices", None, "milho", "unknown_crop", 1),
        ("prices", None, "", "no_data", 1), ("revenue_per_hectare", "bag", "soja", "unknown_municipality", 1),
        ("revenue_per_hectare", "iju", "soja", "no_data", 2)}
