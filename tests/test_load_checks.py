"""Checks that stop a load leave the published warehouse as it was (logs made up for the test)."""

import datetime as dt
import json

import pandas as pd
import pytest
from agrolens.plans.warehouse import Warehouse
from agrolens.sources.tables import Inputs

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def body(name_by_code):
    elems = [{"D1C": "header"}]
    for code, name in name_by_code.items():
        elems.append({"D1C": str(code), "D1N": name, "D2C": "214", "D2N": "q", "D3C": "2020", "D3N": "2020",
                      "D4C": "40124", "D4N": "Soybean (grain)", "MN": "t", "V": "10"})
    return json.dumps(elems)


def write_log(folder, attempts):
    rows = [dict(body_id=i, requested_year=y, batch_id=b, request_url="u", fetched_at=T0 + dt.timedelta(days=i),
                 http_status=200, body=text) for i, (y, b, text) in enumerate(attempts)]
    pd.DataFrame(rows).astype({"requested_year": "int32", "http_status": "int32"}).to_parquet(
        f"{folder}/production_bodies.parquet", coerce_timestamps="us")


def test_rename_after_replacement_is_not_a_conflict(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    # the only slice holding code 1 is replaced, so the two names never coexist
    write_log(folder, [(2020, 0, body({1: "Alpha - RS"})), (2020, 0, body({1: "Alfa -RS"}))])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.apply("production", Inputs(spark, str(folder)).production_bodies)
    assert [(r.municipality_id, r.municipality, r.state) for r in wh.table("dim_municipality").collect()] == \
        [(1, "Alfa", "RS")]
