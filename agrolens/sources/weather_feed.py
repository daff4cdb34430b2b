"""Weather feed: recorded fetches of daily rain and reference evapotranspiration.

A body is a JSON object whose ``daily`` holds three parallel arrays: ``time`` (ISO
dates), ``precipitation_sum`` and ``et0_fao_evapotranspiration`` (mm). The slice is the
municipality the request was made for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import parse_measure, valid_json
from agrolens.operators.timeline import spread_evenly, with_validity_of_payloads
from agrolens.schemas import WEATHER_PAYLOAD

SLICE = ["municipality_id"]
FEED = "weather"


def _len(arr: F.Column) -> F.Column:
    return F.coalesce(F.size(arr), F.lit(0))


def attempts(bodies: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per fetch attempt with outcome, reason and the three daily arrays.

    A load fails on a non-200 status, a null or invalid body, or a measure array shorter
    than ``time`` (a missing array counts as empty). Elements beyond the length of
    ``time`` are ignored; a body without ``daily`` or ``time`` loads no rows.
    """
    parsed = F.from_json(F.col("body"), WEATHER_PAYLOAD, {"mode": "PERMISSIVE"})
    staged = spread_evenly(bodies).select("body_id", "municipality_id", "start_date", "end_date", "fetched_at",
                           "http_status", "body", parsed.getField("daily").alias("_d"))
    n = _len(F.col("_d.time"))
    short = (_len(F.col("_d.precipitation_sum")) < n) | (_len(F.col("_d.et0_fao_evapotranspiration")) < n)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~valid_json(F.col("body")), F.lit("invalid_json"))
              .when(short, F.lit("short_array")))
    out = (staged
           .withColumn("reason", reason)
           .withColumn("ok", F.col("reason").isNull())
           .withColumn("days", F.when(F.col("ok"), F.arrays_zip(
               F.col("_d.time").alias("time"),
               F.slice(F.coalesce(F.col("_d.precipitation_sum"), F.array().cast("array<string>")), 1, n).alias("rain"),
               F.slice(F.coalesce(F.col("_d.et0_fao_evapotranspiration"), F.array().cast("array<string>")), 1, n).alias("et0"))))
           .withColumn("rows_loaded", F.when(F.col("ok"), n).otherwise(0).cast("bigint"))
           .drop("_d"))
    if not keep_body:
        out = out.drop("body")
    return with_validity_of_payloads(out, SLICE, "days")


def rows(timeline: DataFrame) -> DataFrame:
    """Daily raw weather rows of every successful load, with their replay interval."""
    return (timeline.where("ok")
            .select("body_id", "fetched_at", "loaded_at", "valid_until", "municipality_id",
                    F.inline("days"))
            .select("body_id", "fetched_at", "loaded_at", "valid_until", "municipality_id",
                    F.col("time").try_cast("date").alias("date"),
                    parse_measure(F.col("rain")).alias("rain_mm"),
                    parse_measure(F.col("et0")).alias("et0_mm")))


RAW_COLUMNS = ["municipality_id", "date", "rain_mm", "et0_mm"]
