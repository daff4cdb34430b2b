"""Attempts that reach the warehouse after later ones, and the files that a refresh leaves alone."""

import json
import random
from glob import glob

import pandas as pd
import pytest

from agrolens.plans.warehouse import Warehouse
from agrolens.sources.tables import Inputs
from tests.test_replay_random import make_logs

TABLES = ["raw_production", "raw_weather", "raw_prices", "dim_municipality", "dim_crop", "fact_production",
          "fact_season_weather", "fact_monthly_price"]
LOGS = ["production_bodies", "weather_bodies", "price_bodies"]


def contents(warehouse):
    return {name: sorted(map(tuple, warehouse.table(name).drop("ingested_at").collect()), key=repr) for name in TABLES}


@pytest.mark.parametrize("seed", [11, 12])
def test_late_attempts_give_the_same_mart_as_a_fresh_run(spark, tmp_path, seed):
    make_logs(seed, tmp_path)
    part = tmp_path / "part"
    part.mkdir()
    pd.read_parquet(tmp_path / "price_series.parquet").to_parquet(part / "price_series.parquet")
    draw = random.Random(seed)
    for name in LOGS:
        log = pd.read_parquet(tmp_path / f"{name}.parquet")
        first = [body_id == 99 or draw.random() < 0.5 for body_id in log.body_id]
        log[first].to_parquet(part / f"{name}.parquet", coerce_timestamps="us")
    late, fresh = Warehouse(spark, str(tmp_path / "late")), Warehouse(spark, str(tmp_path / "fresh"))
    late.refresh(Inputs(spark, str(part)))
    report = late.refresh(Inputs(spark, str(tmp_path)))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, fresh.refresh(Inputs(spark, str(tmp_path))).collect()))
    assert contents(late) == contents(fresh)


def test_a_refresh_writes_only_what_its_slices_change(spark, tmp_path):
    # Made up for the test: one slice for each of ten years; the last attempt revises 2015.
    def body(year, value):
        element = {"D1C": "1", "D1N": "Alpha - RS", "D2C": "214", "D2N": "q", "D3C": str(year), "D3N": str(year),
                   "D4C": "40124", "D4N": "Soybean (grain)", "MN": "t", "V": value}
        return json.dumps([{}, element])

    bodies = [(year, body(year, "1")) for year in range(2010, 2020)] + [(2015, body(2015, "2"))]
    log = spark.createDataFrame(
        [(k, year, 0, "u", 200, text) for k, (year, text) in enumerate(bodies)],
        "body_id long, requested_year int, batch_id long, request_url string, http_status int, body string"
    ).selectExpr("*", "timestamp_seconds(1600000000 + body_id) AS fetched_at")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.apply("production", log.where("body_id < 10"))
    before = warehouse.manifest()["tables"]
    files = {path: open(path, "rb").read() for path in glob(f"{tmp_path}/tables/**/*.parquet", recursive=True)}
    warehouse.apply("production", warehouse.pending(log, "production"))
    after = warehouse.manifest()["tables"]
    assert all(open(path, "rb").read() == data for path, data in files.items())
    assert after["dim_municipality"] == before["dim_municipality"] and after["dim_crop"] == before["dim_crop"]
    assert set(before["raw_production"]) < set(after["raw_production"])
    kept = set(before["fact_production"]) & set(after["fact_production"])
    assert len(kept) == len(before["fact_production"]) - 1
    produced = {row.year: int(row.produced_t) for row in warehouse.table("fact_production").collect()}
    assert produced == {year: 2 if year == 2015 else 1 for year in range(2010, 2020)}
