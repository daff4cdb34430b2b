"""Quota decisions against an event-by-event reference, plus the rule's worked cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from agrolens.operators.sessions import assign_sessions
from agrolens.plans import service
from tests import brute

DATA = os.environ.get("TEST_DATA_DIR", "")
ROOTS = [os.path.join(DATA, n) for n in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(DATA, n))]
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def events(spark, rows):
    """rows: (event_id, client, seconds after T0[, path, authorized, service]); made up for the test."""
    full = [(r + (None, True, "edge-a"))[:6] if len(r) < 6 else r for r in rows]
    data = [(eid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), "GET", path or "/mcp",
             client, None, auth, svc, None, None) for eid, client, s, path, auth, svc in full]
    return spark.createDataFrame(data, "event_id bigint, ts timestamp, logged_at timestamp, method string, "
                                       "path string, forwarded_for string, peer string, authorized boolean, "
                                       "service string, tool string, arguments string")


def admitted(df):
    return {r.event_id: r.admitted for r in df.collect()}


@pytest.mark.parametrize("root", ROOTS)
def test_sliding_quota_matches_reference(spark, root):
    df = brute.request_events(root)
    for limit in (30, 2):
        ref = brute.sliding(list(zip(df["client"], df["t"], df["event_id"])), 60_000_000, limit)
        got = admitted(service.sliding_quota(spark, root, 60.0, limit))
        assert got == ref


@pytest.mark.parametrize("root", ROOTS[:2])
def test_tiered_quota_matches_reference(spark, root):
    for per_service in (False, True):
        got = {r.event_id: r.decision for r in service.tiered_quota(spark, root, per_service).collect()}
        assert got == brute.tiered(root, per_service)


def test_sessions_split_at_full_gaps_across_buckets(spark):
    secs = [0, 30, 89, 149, 3599, 3600, 3659, 3720, 7300]
    ev = events(spark, [(i, "c", s) for i, s in enumerate(secs)]).select("event_id", F.lit("c").alias("client"), "ts")
    got = {r.event_id: r.session_start for r in assign_sessions(ev, "client", "ts", "event_id", 60, 3600).collect()}
    starts = [0, 0, 0, 149, 3599, 3599, 3599, 3720, 7300]
    assert [got[i] for i in range(len(secs))] == [T0 + dt.timedelta(seconds=s) for s in starts]
