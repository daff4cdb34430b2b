"""Randomised fetch logs: the set-based replay must equal applying loads one by one.

The logs are made up for the test: small production and price bodies with revisions,
failed and header-only attempts, equal fetch times, keys reported by several slices and
series that are later emptied.
"""

import datetime as dt
import json
import math
import random

import pandas as pd
import pytest

from agrolens.plans.model import Mart
from agrolens.plans.warehouse import StopRequested, Warehouse
from agrolens.sources.tables import Inputs
from tests import brute

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
NAMES = {1: "Alpha - RS", 2: "Beta-Sul -RS", 3: "Gama  -  RS"}
CROPS = {40124: "Soybean (grain)", 40102: "Rice (paddy)"}
VALUES = ["10", "12.5", "..", "-", "X", None, "7", "1.2345675", "100"]


def production_body(rng, requested_year):
    header = {"D1C": "Municipality (Code)", "V": "Value"}
    elems = [header]
    for _ in range(rng.randint(0, 8)):
        m = rng.choice(list(NAMES))
        year = requested_year if rng.random() < 0.8 else requested_year + 1
        crop = rng.choice(list(CROPS))
        elems.append({"D1C": str(m), "D1N": NAMES[m], "D2C": str(rng.choice([216, 214, 112])), "D2N": "v",
                      "D3C": str(year), "D3N": str(year), "D4C": str(crop), "D4N": CROPS[crop],
                      "MN": "t", "V": rng.choice(VALUES)})
    return json.dumps(elems)


def make_logs(seed, folder):
    rng = random.Random(seed)
    # An early load names every municipality and crop, so that no later load is rejected.
    known = [{"D1C": str(m), "D1N": name, "D2C": "214", "D2N": "v", "D3C": "2019", "D3N": "2019", "D4C": str(crop),
              "D4N": CROPS[crop], "MN": "t", "V": "1"} for m, name in NAMES.items() for crop in CROPS]
    prod = [dict(body_id=99, requested_year=2019, batch_id=9, request_url="u", fetched_at=T0 - dt.timedelta(days=1),
                 http_status=200, body=json.dumps([{"D1C": "h"}, *known]))]
    for i in range(rng.randint(6, 14)):
        year, batch = rng.choice([2020, 2021]), rng.choice([0, 1])
        status = 200 if rng.random() < 0.85 else 500
        kind = rng.random()
        body = (None if status != 200 else
                "[{\"truncated\": " if kind < 0.08 else
                json.dumps([{"D1C": "h"}]) if kind < 0.2 else
                production_body(rng, year))
        if kind > 0.95 and body:
            body = json.dumps([{"D1C": "h"}, {"D1C": "4.5", "D3C": "2020", "D4C": "40124"}])
        prod.append(dict(body_id=i, requested_year=year, batch_id=batch, request_url="u",
                         fetched_at=T0 + dt.timedelta(days=rng.randint(0, 5)), http_status=status, body=body))
    series = pd.DataFrame([dict(series_id="S1", crop_id=40124, kg_per_bag=60, region="r", first_year=2000),
                           dict(series_id="S2", crop_id=40124, kg_per_bag=50, region="r", first_year=2000)])
    prices = []
    for i in range(rng.randint(3, 8)):
        sid = rng.choice(["S1", "S2", "S9"])
        pts = [{"VALDATA": f"{rng.choice([2011, 2012, 2013])}-{rng.randint(1, 3):02d}-{rng.choice([1, 15]):02d}"
                           f"T00:00:00{rng.choice(['-03:00', '+03:00', ''])}",
                "VALVALOR": rng.choice([10.5, 11, None, "12.25", 13.125])} for _ in range(rng.randint(0, 5))]
        prices.append(dict(body_id=100 + i, series_id=sid, fetched_at=T0 + dt.timedelta(days=rng.randint(0, 4)),
                           http_status=200, body=json.dumps({"value": pts})))
    weather = []
    for i in range(rng.randint(2, 6)):
        m = rng.choice(list(NAMES))
        days = [dt.date(2020, 12, 28) + dt.timedelta(days=d) for d in range(rng.randint(0, 8))]
        rain = [rng.choice([0.5, 2.0, None]) for _ in days]
        if rng.random() < 0.2:
            rain = rain[:-1]
        daily = {"time": [d.isoformat() for d in days], "precipitation_sum": rain,
                 "et0_fao_evapotranspiration": [1.0 for _ in days]}
        weather.append(dict(body_id=200 + i, municipality_id=m, start_date=dt.date(2020, 1, 1),
                            end_date=dt.date(2021, 1, 1), fetched_at=T0 + dt.timedelta(days=rng.randint(0, 4)),
                            http_status=200, body=json.dumps({"daily": daily})))
    pd.DataFrame(prod).astype({"requested_year": "int32", "http_status": "int32"}).to_parquet(
        f"{folder}/production_bodies.parquet", coerce_timestamps="us")
    pd.DataFrame(prices).astype({"http_status": "int32"}).to_parquet(f"{folder}/price_bodies.parquet", coerce_timestamps="us")
    pd.DataFrame(weather).astype({"http_status": "int32", "municipality_id": "int32"}).to_parquet(
        f"{folder}/weather_bodies.parquet", coerce_timestamps="us")
    series.astype({"crop_id": "int32", "kg_per_bag": "int32", "first_year": "int32"}).to_parquet(
        f"{folder}/price_series.parquet")


@pytest.mark.parametrize("seed", range(6))
def test_random_logs_match_sequential_replay(spark, tmp_path, seed):
    make_logs(seed, tmp_path)
    root = str(tmp_path)
    m = Mart(spark, root)
    prod, prices, weather = brute.ProductionReplay(root), brute.PriceReplay(root), brute.WeatherReplay(root)
    got = {(r.municipality_id, r.year, r.crop_id): (r.harvested_ha, r.produced_t, r.yield_kg_ha)
           for r in m.fact_production.collect()}
    assert got == prod.fact
    got = {(r.crop_id, r.year, r.month): (r.price_per_bag, r.kg_per_bag) for r in m.fact_monthly_price.collect()}
    assert got == prices.fact
    got = {(r.municipality_id, r.season): (r.season_rain_mm, r.season_et0_mm) for r in m.fact_season_weather.collect()}
    assert got == weather.fact

    if seed >= 2:
        return
    # the same log applied in small committed batches, stopped and resumed, gives the same mart
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(StopRequested):
        wh.refresh(Inputs(spark, root), attempts_per_commit=3, stop_after_commits=2)
    Warehouse(spark, wh.location).refresh(Inputs(spark, root), attempts_per_commit=3)
    got = {(r.municipality_id, r.year, r.crop_id): (r.harvested_ha, r.produced_t, r.yield_kg_ha)
           for r in wh.table("fact_production").collect()}
    assert got == prod.fact
    got = {(r.crop_id, r.year, r.month): (r.price_per_bag, r.kg_per_bag)
           for r in wh.table("fact_monthly_price").collect()}
    assert got == prices.fact


def test_commits_of_a_resumable_refresh_grow_with_the_logarithm_of_the_log(spark, tmp_path):
    make_logs(0, tmp_path)
    inputs = Inputs(spark, str(tmp_path))
    in_batches, at_once = Warehouse(spark, str(tmp_path / "batches")), Warehouse(spark, str(tmp_path / "once"))
    report = in_batches.refresh(inputs, attempts_per_commit=1).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, at_once.refresh(inputs).collect()))
    # Batches of 1, 1, 2, 4 and so on; each of the three feeds ends with a smaller one.
    assert in_batches.manifest()["version"] <= 4 + math.log2(len(report)) < len(report)
