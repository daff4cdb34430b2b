"""Streaming jobs over a request log that arrives in several files, with a restart."""

import json
import os

import pandas as pd
import pytest
from tests import brute

DATA = os.environ.get("TEST_DATA_DIR", "")
ROOT = os.path.join(DATA, "sf0.001")


def stage_log(src_root, folder, parts):
    """Copy the request log into ``parts`` files in arrival order (same rows, split)."""
    df = pd.read_parquet(f"{src_root}/edge_requests.parquet").sort_values(["logged_at", "event_id"])
    table = folder / "edge_requests.parquet"
    table.mkdir()
    chunks = [df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        p = table / f"part-{i:03d}.parquet"
        chunk.to_parquet(p, coerce_timestamps="us")
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return df, paths


def reference(df: pd.DataFrame, limit=30) -> dict:
    df = df.drop_duplicates("event_id").copy()
    df["client"] = [brute.client_of(f, p) for f, p in zip(df["forwarded_for"], df["peer"])]
    df["t"] = [brute.micros(t) for t in df["ts"]]
    df["late"] = [(brute.micros(a) - brute.micros(t)) > 600_000_000 for a, t in zip(df["logged_at"], df["ts"])]
    on_time = df[~df["late"]]
    admitted = brute.sliding(list(zip(on_time["client"], on_time["t"], on_time["event_id"])), 60_000_000, limit)
    out = {e: ("admitted" if ok else "rejected") for e, ok in admitted.items()}
    out.update({e: "late" for e in df.loc[df["late"], "event_id"]})
    return out


def interleave(table, source, parts):
    """Deal a table's rows to files that each span its whole time, so none follows another."""
    df = pd.read_parquet(source)
    table.mkdir()
    for i in range(parts):
        path = table / f"part-{i}.parquet"
        df.iloc[i::parts].to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return df


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_feed_stream_applies_attempts_that_arrive_after_later_ones(spark, tmp_path, files_per_batch):
    from agrolens.plans import mart_jobs
    from agrolens.plans.warehouse import Warehouse
    from agrolens.streaming import feeds

    for name in ("price_series", "crop_codes"):
        pd.read_parquet(f"{ROOT}/{name}.parquet").to_parquet(tmp_path / f"{name}.parquet")
    for name in feeds.TABLE.values():
        interleave(tmp_path / f"{name}.parquet", f"{ROOT}/{name}.parquet", 3)
    streamed = feeds.stream_feed_loads(spark, str(tmp_path), location=str(tmp_path / "s"),
                                       files_per_batch=files_per_batch)
    batch = mart_jobs.refresh_warehouse(spark, ROOT, location=str(tmp_path / "b"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    a, b = Warehouse(spark, str(tmp_path / "s" / "warehouse")), Warehouse(spark, str(tmp_path / "b"))
    for name in ("fact_production", "fact_season_weather", "fact_monthly_price"):
        assert sorted(map(tuple, a.table(name).collect())) == sorted(map(tuple, b.table(name).collect()))


@pytest.mark.skipif(not os.path.isdir(ROOT), reason="needs the sf0.001 tables")
def test_feed_stream_matches_batch_refresh(spark, tmp_path):
    from agrolens.plans import mart_jobs
    from agrolens.plans.warehouse import Warehouse
    from agrolens.streaming import feeds

    cols = ["feed", "body_id", "slice", "outcome", "rows_loaded"]
    streamed = feeds.stream_feed_loads(spark, ROOT, location=str(tmp_path / "s"))
    batch = mart_jobs.refresh_warehouse(spark, ROOT, location=str(tmp_path / "b"))
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    a, b = Warehouse(spark, str(tmp_path / "s" / "warehouse")), Warehouse(spark, str(tmp_path / "b"))
    for name in ("fact_production", "fact_season_weather", "fact_monthly_price"):
        assert sorted(map(tuple, a.table(name).collect())) == sorted(map(tuple, b.table(name).collect()))
