"""Feed parsing, replay and mart builders against a sequential reference replay."""

import datetime
import os
import re
from decimal import Decimal

import pytest

from agrolens.operators.timeline import END_ID
from agrolens.plans import mart_jobs
from agrolens.plans.model import Mart
from agrolens.sources import weather_feed
from tests import brute

DATA = os.environ.get("TEST_DATA_DIR", "")
ROOTS = [os.path.join(DATA, n) for n in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(DATA, n))]


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def ref_rows(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("root", ROOTS)
def test_facts_and_dimensions_match_sequential_replay(spark, root):
    m = Mart(spark, root)
    prod, weather, prices = brute.ProductionReplay(root), brute.WeatherReplay(root), brute.PriceReplay(root)
    got = {(r.municipality_id, r.year, r.crop_id): (r.harvested_ha, r.produced_t, r.yield_kg_ha)
           for r in m.fact_production.collect()}
    assert got == prod.fact
    got = {(r.municipality_id, r.season): (r.season_rain_mm, r.season_et0_mm) for r in m.fact_season_weather.collect()}
    assert got == weather.fact
    got = {(r.crop_id, r.year, r.month): (r.price_per_bag, r.kg_per_bag) for r in m.fact_monthly_price.collect()}
    assert got == prices.fact
    assert {r.municipality_id: (r.municipality, r.state) for r in m.dim_municipality.collect()} == prod.dim_m
    assert {r.crop_id: r.crop for r in m.dim_crop.collect()} == prod.dim_c
    assert not prod.conflict


def test_measure_parsing_rules():
    assert brute.measure("..") is None and brute.measure("X") is None and brute.measure("NaN") is None
    assert brute.measure("1.2345675") == Decimal("1.234568")


def test_second_refresh_changes_nothing(spark, tmp_path):
    root = ROOTS[0]
    location = str(tmp_path / "wh")
    first = rows_of(mart_jobs.refresh_warehouse(spark, root, location=location),
                    ["feed", "body_id", "slice", "outcome", "rows_loaded"])
    from agrolens.plans.warehouse import Warehouse

    wh = Warehouse(spark, location)
    before = {n: wh.table(n).drop("ingested_at").collect() for n in ("fact_production", "dim_municipality", "raw_weather")}
    version = wh.manifest()["version"]
    again = rows_of(mart_jobs.refresh_warehouse(spark, root, location=location),
                    ["feed", "body_id", "slice", "outcome", "rows_loaded"])
    assert again == first and Warehouse(spark, location).manifest()["version"] == version
    after = {n: wh.table(n).drop("ingested_at").collect() for n in before}
    assert all(sorted(map(tuple, before[n]), key=repr) == sorted(map(tuple, after[n]), key=repr) for n in before)


def test_views_stay_in_the_jvm(spark):
    from agrolens.plans import dashboards

    for job in (dashboards.production_view, dashboards.revenue_per_hectare, dashboards.price_seasonality):
        plan = job(spark, ROOTS[0])._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_loads_are_dated_without_their_bodies(spark):
    # Made-up weather bodies of one municipality, the second of which replaces the first.
    body = '{"daily": {"time": ["2024-01-0%d"], "precipitation_sum": [1.5], "et0_fao_evapotranspiration": [2.0]}}'
    bodies = spark.createDataFrame(
        [(n, 7, "2024-01-01", "2024-01-09", datetime.datetime(2024, 2, n), 200, body % n) for n in (1, 2)],
        "body_id long, municipality_id int, start_date string, end_date string, fetched_at timestamp, http_status int, body string")
    rows = weather_feed.rows(weather_feed.attempts(bodies))
    assert [(r.date.day, r.valid_until.body_id) for r in rows.orderBy("body_id").collect()] == [(1, 2), (2, END_ID)]
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    windows = re.findall(r"^\(\d+\) Window\nInput \[\d+\]: (.*)$", plan, re.M)
    assert windows and not any("days" in columns or "_d#" in columns for columns in windows)
