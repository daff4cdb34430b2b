"""Reports over the request log of the public query service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.cleaning import utc_day
from agrolens.operators.quota import distinct_events, with_client
from agrolens.operators.sessions import assign_sessions, session_summary

LATE_AFTER_SECONDS = 600


def delay_micros() -> F.Column:
    return F.unix_micros("logged_at") - F.unix_micros("ts")


def is_late(allowed_seconds: float = LATE_AFTER_SECONDS) -> F.Column:
    return delay_micros() > F.lit(int(allowed_seconds * 1_000_000))


def rejected_clients_daily(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    days = distinct_events(requests).select("event_id", utc_day(F.col("ts")).alias("day"))
    d = decisions.join(days, "event_id")
    per = (d.groupBy("day", "client")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("decision") == "client_limited").alias("client_limited"),
                F.count_if(F.col("decision") == "unauthorized").alias("unauthorized"),
                F.count_if(F.col("decision") == "shared_limited").alias("shared_limited")))
    return per.where((F.col("client_limited") + F.col("unauthorized") + F.col("shared_limited")) > 0)


def late_arrivals_report(requests: DataFrame, allowed_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    ev = distinct_events(requests)
    return (ev.groupBy("service", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_late(allowed_seconds)).alias("late_events"),
                 (F.max(delay_micros()) / F.lit(1_000_000.0)).alias("max_delay_seconds")))


def tool_usage_daily(requests: DataFrame) -> DataFrame:
    ev = with_client(distinct_events(requests)).where(F.col("tool").isNotNull())
    return (ev.groupBy(utc_day(F.col("ts")).alias("day"), "tool")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("client").alias("distinct_clients"),
                 F.count_if(F.col("authorized")).alias("authorized_calls")))


def distinct_clients_daily_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per day (relative standard deviation ``rsd``);
    sketches are merged across partitions, so memory per day is fixed."""
    return (with_client(requests).groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("client", rsd).alias("clients")))


def top_clients_daily(requests: DataFrame, n: int = 10) -> DataFrame:
    counts = (with_client(distinct_events(requests))
              .groupBy(utc_day(F.col("ts")).alias("day"), "client").agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("client"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", "rank", "client", "requests"))


def heavy_hitter_clients(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of a day's rows (repeated lines included).

    Counts per (day, client) are pre-aggregated on the map side, so each task holds one
    counter per client it has seen; the per-day totals are a second small aggregate.
    The counts are exact, which is within every error bound of an approximate answer.
    """
    per = (with_client(requests).groupBy(utc_day(F.col("ts")).alias("day"), "client")
           .agg(F.count(F.lit(1)).alias("requests")))
    totals = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    return (per.join(totals, "day").where(F.col("requests") >= F.lit(share) * F.col("_total"))
            .select("day", "client", "requests"))


def client_sessions(requests: DataFrame, gap_seconds: float = 60.0) -> DataFrame:
    ev = with_client(distinct_events(requests)).select("event_id", "client", "ts")
    return (session_summary(assign_sessions(ev, "client", "ts", "event_id", gap_seconds), "client", "ts")
            .select("client", "session_start", "session_end", "requests"))
