"""Price feed: recorded fetches of monthly commodity price series.

A body is ``{"value": [{"VALDATA": ..., "VALVALOR": ...}, ...]}``. The slice is the
series; crop and bag weight come from the series table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import parse_measure, valid_json
from agrolens.operators.timeline import spread_evenly, with_validity_of_payloads
from agrolens.schemas import PRICE_PAYLOAD

SLICE = ["series_id"]
FEED = "prices"
# Points before this year are in older currencies and are dropped.
DEFAULT_FIRST_YEAR = 2012


def point_date(valdata: F.Column) -> F.Column:
    """Calendar date of a point: the first 10 characters; any time or offset is ignored."""
    return F.substring(valdata, 1, 10).try_cast("date")


def attempts(bodies: DataFrame, series: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
             keep_body: bool = False) -> DataFrame:
    """One row per fetch attempt with outcome, reason and the kept points.

    A load fails on a non-200 status, a null or invalid body, or a series that is not in
    the series table. Kept points have a date whose year is at least ``first_year``.
    """
    parsed = F.from_json(F.col("body"), PRICE_PAYLOAD, {"mode": "PERMISSIVE"})
    known = series.select("series_id", "crop_id", "kg_per_bag")
    staged = (spread_evenly(bodies).select("body_id", "series_id", "fetched_at", "http_status", "body",
                            parsed.getField("value").alias("_v"))
              .join(known, "series_id", "left")
              .withColumn("_known", F.col("crop_id").isNotNull() | F.col("kg_per_bag").isNotNull()))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~valid_json(F.col("body")), F.lit("invalid_json"))
              .when(~F.col("_known"), F.lit("unknown_series")))
    kept = F.filter(F.coalesce(F.col("_v"), F.array().cast(PRICE_PAYLOAD["value"].dataType)),
                    lambda p: F.year(point_date(p["VALDATA"])) >= F.lit(first_year))
    out = (staged
           .withColumn("reason", reason)
           .withColumn("ok", F.col("reason").isNull())
           .withColumn("points", F.when(F.col("ok"), kept))
           .withColumn("rows_loaded", F.when(F.col("ok"), F.size(kept)).otherwise(0).cast("bigint"))
           .drop("_v", "_known"))
    if not keep_body:
        out = out.drop("body")
    return with_validity_of_payloads(out, SLICE, "points")


def rows(timeline: DataFrame) -> DataFrame:
    """Raw price points of every successful load, with their replay interval."""
    return (timeline.where("ok")
            .select("body_id", "fetched_at", "loaded_at", "valid_until", "series_id", "crop_id",
                    "kg_per_bag", F.inline("points"))
            .select("body_id", "fetched_at", "loaded_at", "valid_until", "series_id", "crop_id",
                    point_date(F.col("VALDATA")).alias("date"),
                    parse_measure(F.col("VALVALOR")).alias("price"),
                    "kg_per_bag"))


RAW_COLUMNS = ["series_id", "crop_id", "date", "price", "kg_per_bag"]
