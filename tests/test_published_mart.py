"""Views and lookups over the published mart, and jobs that write their results."""

import datetime as dt
import json

import pandas as pd
import pytest

from agrolens.operators import forecast
from agrolens.operators.mart import LoadRejected
from agrolens.plans import dashboards, mart_jobs, service
from agrolens.plans.warehouse import Warehouse

VIEWS = [getattr(dashboards, name) for name in dashboards.VIEW_NAMES]
LOOKUPS = [service.lookup_production, service.lookup_season_rain, service.lookup_prices, service.lookup_revenue]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_views_and_lookups_answer_without_the_logs(spark, data_dir, tmp_path):
    root, location, absent = f"{data_dir}/sf0.001", str(tmp_path / "mart"), str(tmp_path / "absent")
    mart_jobs.refresh_warehouse(spark, root, location)
    assert Warehouse(spark, location).manifest()["version"] == 1
    for job in [*VIEWS, *LOOKUPS, dashboards.top_producers, dashboards.dry_spells]:
        stored = rows(job(spark, absent, location=location))
        assert stored and stored == rows(job(spark, root)), job.__name__


def test_failed_weather_check_publishes_nothing(spark, tmp_path):
    # Logs made up for the test: the weather of municipality 2, which production does not know.
    at = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    element = {"D1C": "1", "D1N": "Alpha - RS", "D2C": "214", "D2N": "q", "D3C": "2020", "D3N": "2020", "D4C": "40124",
               "D4N": "Soybean (grain)", "MN": "t", "V": "10"}
    production = dict(body_id=1, requested_year=2020, batch_id=0, request_url="u", fetched_at=at, http_status=200,
                      body=json.dumps([{}, element]))
    daily = {"time": ["2020-12-01"], "precipitation_sum": [1.0], "et0_fao_evapotranspiration": [1.0]}
    weather = dict(body_id=2, municipality_id=2, start_date=at.date(), end_date=at.date(), fetched_at=at,
                   http_status=200, body=json.dumps({"daily": daily}))
    ints = {"http_status": "int32"}
    pd.DataFrame([production]).astype(ints | {"requested_year": "int32"}).to_parquet(
        tmp_path / "production_bodies.parquet", coerce_timestamps="us")
    pd.DataFrame([weather]).astype(ints | {"municipality_id": "int32"}).to_parquet(
        tmp_path / "weather_bodies.parquet", coerce_timestamps="us")
    spark.createDataFrame([], "series_id string, crop_id int, kg_per_bag int").write.parquet(
        str(tmp_path / "price_series.parquet"))
    spark.createDataFrame([], "crop_id int, harvest_month int").write.parquet(str(tmp_path / "crop_codes.parquet"))
    location = str(tmp_path / "mart")
    with pytest.raises(LoadRejected):
        mart_jobs.refresh_warehouse(spark, str(tmp_path), location)
    assert Warehouse(spark, location).manifest() is None


def test_incremental_refresh_starts_from_the_stored_mart(spark, data_dir, tmp_path):
    root, location = f"{data_dir}/sf0.001", str(tmp_path / "mart")
    full = rows(mart_jobs.refresh_production(spark, root, location))
    version = Warehouse(spark, location).manifest()["version"]
    again = mart_jobs.incremental_refresh_production(spark, root, location=location)
    assert rows(again) == full
    assert Warehouse(spark, location).manifest()["version"] == version


def test_crop_without_history_gets_a_forecast(spark):
    production = spark.createDataFrame([(1, 7, 2020, 10.0), (1, 7, 2021, 20.0), (1, 7, 2022, 15.0), (1, 8, 2022, 4.0)],
                                       "municipality_id int, crop_id int, year int, yield_kg_ha double")
    season = spark.createDataFrame([], "municipality_id int, season int, season_rain_mm double")
    got = {r.crop_id: r.prediction for r in forecast.yield_forecast(production, season, 2022).collect()}
    assert got[8] == 15.0 and set(got) == {7, 8}
