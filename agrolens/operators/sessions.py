"""Splitting each key's events into sessions separated by a minimum gap.

A session starts at a key's first event and at every event at least ``gap`` after the
previous event of the key. Sessions are computed without putting a whole key into one
window partition: events are windowed per (key, time bucket), and only a small summary
per (key, bucket) (first and last event time, last session start) is windowed per key
to carry a session across bucket boundaries. A key that holds a third of all events is
therefore spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def assign_sessions(events: DataFrame, key: str, ts: str, order: str, gap_seconds: float,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start`` (timestamp of the session's first event) to every event.

    Events are ordered by (``ts``, ``order``) within a key; ``gap_seconds`` or more
    between consecutive events starts a new session.
    """
    gap = int(round(gap_seconds * 1_000_000))
    bucket = int(bucket_seconds) * 1_000_000
    ev = (events.withColumn("_t", F.unix_micros(F.col(ts)))
          .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket))))
    local = Window.partitionBy(key, "_b").orderBy("_t", order)
    by_bucket = Window.partitionBy(key).orderBy("_b")

    first_pass = ev.withColumn("_prev_local", F.lag("_t").over(local))
    # last event of the previous non-empty bucket of the same key
    buckets = (first_pass.groupBy(key, "_b").agg(F.max("_t").alias("_last_t"))
               .select(key, "_b", F.lag("_last_t").over(by_bucket).alias("_prev_bucket_last")))
    flagged = (first_pass.join(buckets, [key, "_b"])
               .withColumn("_prev", F.coalesce("_prev_local", "_prev_bucket_last"))
               .withColumn("_new", F.col("_prev").isNull() | ((F.col("_t") - F.col("_prev")) >= F.lit(gap)))
               .withColumn("_start_local",
                           F.last(F.when(F.col("_new"), F.col("_t")), ignorenulls=True)
                           .over(local.rowsBetween(Window.unboundedPreceding, 0))))
    # session start carried into a bucket from earlier buckets of the key
    carried = (flagged.groupBy(key, "_b").agg(F.max(F.when(F.col("_new"), F.col("_t"))).alias("_last_start"))
               .select(key, "_b", F.last("_last_start", ignorenulls=True)
                       .over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    return (flagged.join(carried, [key, "_b"])
            .withColumn("session_start", F.timestamp_micros(F.coalesce("_start_local", "_carry")))
            .drop("_t", "_b", "_prev_local", "_prev_bucket_last", "_prev", "_new", "_start_local", "_carry"))


def session_summary(events_with_sessions: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per session: key, session_start, session_end (last event), requests."""
    return (events_with_sessions.groupBy(key, "session_start")
            .agg(F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("requests")))
