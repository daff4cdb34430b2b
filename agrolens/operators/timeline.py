"""Replaying a log of slice loads as one set-based computation.

A feed is a log of fetch attempts. Each successful attempt *replaces* every raw row of
its slice (a year and batch, a municipality, a series), and after each load the mart is
upserted from the whole raw table: keys present in raw take their current aggregate,
keys that have left raw keep the value they had last. Applying thousands of loads one
after another would be a driver loop of Spark jobs; instead every raw row carries the
interval during which it was part of the raw table:

* ``loaded_at``  - the (fetched_at, body_id) of the load that wrote it;
* ``valid_until`` - the (fetched_at, body_id) of the next successful load of the same
  slice, or :data:`END` when no later load replaced it.

With that, the state after the last load and the value each mart key had when it was
last present in raw are ordinary aggregations:

* the final raw table is the rows with ``valid_until = END``;
* the raw rows of key ``K`` at the last moment ``K`` was present are exactly the rows of
  ``K`` whose ``valid_until`` equals the largest ``valid_until`` among ``K``'s rows
  (two different loads never share an end, and all rows still current share ``END``).

Both steps are partial-then-final aggregations, so nothing is collected per key beyond
the key's own aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END_TS = _dt.datetime(9999, 12, 31, 0, 0, 0)
END_ID = 9_223_372_036_854_775_807


def load_order(fetched_at: str | Column = "fetched_at", body_id: str | Column = "body_id") -> Column:
    """Position of an attempt in the replay order: (fetched_at, body_id)."""
    fa = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    bi = F.col(body_id) if isinstance(body_id, str) else body_id
    return F.struct(fa.alias("fetched_at"), bi.alias("body_id"))


def end_marker() -> Column:
    """``valid_until`` of rows that no later load replaced."""
    return F.struct(F.lit(END_TS).cast("timestamp").alias("fetched_at"),
                    F.lit(END_ID).cast("bigint").alias("body_id"))


def is_current(valid_until: str | Column = "valid_until") -> Column:
    col = F.col(valid_until) if isinstance(valid_until, str) else valid_until
    return col.getField("body_id") == F.lit(END_ID)


def spread_evenly(bodies: DataFrame) -> DataFrame:
    """Spread fetch attempts evenly over tasks before their bodies are parsed.

    A log often arrives as a few large files, which would parse in a handful of tasks, and a
    slice may hold a third of all attempts. The number of tasks is the session's number of
    shuffle partitions, which is set for the size of the data, or the number of cores if larger.
    """
    spark = bodies.sparkSession
    return bodies.repartition(max(spark.sparkContext.defaultParallelism,
                                  int(spark.conf.get("spark.sql.shuffle.partitions"))))


def with_validity(attempts: DataFrame, slice_cols: list[str], ok_col: str = "ok") -> DataFrame:
    """Add ``loaded_at`` and ``valid_until`` to every attempt.

    ``valid_until`` is the order of the next *successful* attempt of the same slice (failed
    attempts change nothing), or :func:`end_marker`. It is null for failed attempts.
    The window is partitioned by slice; a slice holds only its own fetch attempts.
    """
    order = load_order()
    # Latest first, so that the frame only grows and its minimum is carried from row to row.
    w = (Window.partitionBy(*slice_cols).orderBy(F.desc("fetched_at"), F.desc("body_id"))
         .rowsBetween(Window.unboundedPreceding, -1))
    next_ok = F.min(F.when(F.col(ok_col), order)).over(w)
    return (attempts
            .withColumn("loaded_at", order)
            .withColumn("valid_until",
                        F.when(F.col(ok_col), F.coalesce(next_ok, end_marker()))))


def with_validity_of_payloads(attempts: DataFrame, slice_cols: list[str], payload: str) -> DataFrame:
    """:func:`with_validity` for attempts that carry the array ``payload`` of their parsed bodies, which
    is null for failed attempts afterwards.

    Only outcomes are dealt and sorted by slice. The bodies, which may make a single slice large, stay
    spread and get their interval by ``body_id``, which is unique and never null.
    """
    outcomes = attempts.select(*slice_cols, "fetched_at", "body_id", "ok")
    intervals = with_validity(outcomes, slice_cols).select("body_id", "ok", "loaded_at", "valid_until")
    columns = [*attempts.columns, "loaded_at", "valid_until"]
    # Filters on the outcome or the payload stay above the join, where bodies are parsed already.
    return (attempts.drop("ok").join(intervals, "body_id").select(*columns)
            .withColumn(payload, F.when(F.col("ok"), F.col(payload))))


def last_present(rows: DataFrame, key_cols: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate of each key's raw rows at the last moment the key was present in raw.

    ``rows`` are raw rows of successful loads carrying ``valid_until``. ``aggs`` are named
    aggregate expressions. The first aggregation runs per (key, valid_until) with a
    map-side partial step; the second keeps, per key, the group with the latest end.
    """
    per_end = rows.groupBy(*key_cols, "valid_until").agg(*aggs)
    value_cols = [c for c in per_end.columns if c not in key_cols and c != "valid_until"]
    latest = (per_end.groupBy(*key_cols)
              .agg(F.max_by(F.struct(*value_cols), F.col("valid_until")).alias("_v")))
    return latest.select(*key_cols, *[F.col("_v").getField(c).alias(c) for c in value_cols])


def coexisting_values(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Keys that held two different values at the same time in raw.

    Works on the distinct (key, value, interval) triples: the intervals of one value are
    merged into disjoint islands, then the islands of a key are scanned in start order;
    an island that starts before an earlier island has ended overlaps it, and since
    islands of one value never overlap, the two values differ.
    Returns one row per such key: ``key_col`` and ``overlaps``.
    """
    spans = (rows.where(F.col(key_col).isNotNull() & F.col(value_col).isNotNull())
             .select(key_col, value_col, "loaded_at", "valid_until").distinct())
    by_value = Window.partitionBy(key_col, value_col).orderBy("loaded_at", "valid_until")
    prior_end = F.max("valid_until").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans
               .withColumn("_new", F.when(prior_end.isNull() | (F.col("loaded_at") > prior_end), 1)
                           .otherwise(0))
               .withColumn("_island", F.sum("_new").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(key_col, value_col, "_island")
               .agg(F.min("loaded_at").alias("start"), F.max("valid_until").alias("end")))
    by_key = Window.partitionBy(key_col).orderBy("start", value_col)
    earlier_end = F.max("end").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    return (islands.withColumn("_earlier_end", earlier_end)
            .where(F.col("start") < F.col("_earlier_end"))
            .groupBy(key_col).agg(F.count(F.lit(1)).alias("overlaps")))
