"""Production feed: recorded fetches of municipal crop statistics.

A body is a JSON array; element 0 is a header of labels, every later element is one
value of one variable for a municipality, year and crop, with text code (``D1C``...) and
name (``D1N``...) fields. A slice is (requested_year, batch_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import is_bad_int, parse_measure, strict_int, valid_json
from agrolens.operators.timeline import spread_evenly, with_validity_of_payloads
from agrolens.schemas import PRODUCTION_PAYLOAD

SLICE = ["requested_year", "batch_id"]
FEED = "production"

# Variable codes of the three measures.
HARVESTED_AREA = 216
QUANTITY = 214
YIELD = 112


def attempts(bodies: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per fetch attempt with its outcome and parsed data elements.

    Columns: body_id, requested_year, batch_id, fetched_at, http_status, reason (null when
    the load succeeds), ok, rows_loaded, elements (array of the element structs after the
    header), plus ``loaded_at`` and ``valid_until`` of the replay order.
    """
    parsed = F.from_json(F.col("body"), PRODUCTION_PAYLOAD, {"mode": "PERMISSIVE"})
    staged = spread_evenly(bodies).select(
        "body_id", "requested_year", "batch_id", "fetched_at", "http_status", "body",
        parsed.alias("_arr"))
    elements = F.when(F.size("_arr") > 1, F.slice("_arr", 2, F.size("_arr") - 1)).otherwise(
        F.array().cast(PRODUCTION_PAYLOAD))
    bad_code = F.exists(elements, lambda e: is_bad_int(e["D1C"]) | is_bad_int(e["D2C"])
                        | is_bad_int(e["D3C"]) | is_bad_int(e["D4C"]))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~valid_json(F.col("body")), F.lit("invalid_json"))
              .when(bad_code, F.lit("bad_code")))
    out = (staged
           .withColumn("elements", elements)
           .withColumn("reason", reason)
           .withColumn("ok", F.col("reason").isNull())
           .withColumn("rows_loaded", F.when(F.col("ok"), F.size("elements")).otherwise(0).cast("bigint"))
           .drop("_arr"))
    if not keep_body:
        out = out.drop("body")
    return with_validity_of_payloads(out, SLICE, "elements")


def rows(timeline: DataFrame) -> DataFrame:
    """Raw production rows of every successful load, with their replay interval.

    Codes become integers, names and units stay exactly as given, the value becomes a
    6-place decimal (null for '..', '...', '-', 'X' and other non-numbers). Repeated
    elements stay repeated rows. ``value_text`` keeps the original text of ``V``.
    """
    return (timeline.where("ok")
            .select("body_id", "requested_year", "batch_id", "fetched_at", "loaded_at", "valid_until",
                    F.inline("elements"))
            .select("body_id", "requested_year", "batch_id", "fetched_at", "loaded_at", "valid_until",
                    strict_int(F.col("D1C")).alias("municipality_id"),
                    F.col("D1N").alias("municipality"),
                    strict_int(F.col("D3C")).alias("year"),
                    strict_int(F.col("D4C")).alias("crop_id"),
                    F.col("D4N").alias("crop"),
                    strict_int(F.col("D2C")).alias("variable_id"),
                    F.col("D2N").alias("variable"),
                    F.col("MN").alias("unit"),
                    parse_measure(F.col("V")).alias("value"),
                    F.col("V").alias("value_text")))


RAW_COLUMNS = ["municipality_id", "municipality", "year", "crop_id", "crop", "variable_id",
               "variable", "unit", "value"]
