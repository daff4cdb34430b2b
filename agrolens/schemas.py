"""Declared schemas: every input table and every feed payload is read with one of these."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)
"""Stored precision of every measure: 6 decimal places."""

TABLES: dict[str, T.StructType] = {
    "crop_codes": T.StructType([
        T.StructField("crop_id", T.IntegerType()),
        T.StructField("crop", T.StringType()),
        T.StructField("harvest_month", T.IntegerType()),
        T.StructField("variable_ids", T.ArrayType(T.IntegerType())),
    ]),
    "price_series": T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("crop_id", T.IntegerType()),
        T.StructField("kg_per_bag", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
    ]),
    "production_bodies": T.StructType([
        T.StructField("body_id", T.LongType()),
        T.StructField("requested_year", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "weather_sites": T.StructType([
        T.StructField("municipality_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]),
    "weather_bodies": T.StructType([
        T.StructField("body_id", T.LongType()),
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "price_bodies": T.StructType([
        T.StructField("body_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "catalog_entries": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "edge_requests": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("forwarded_for", T.StringType()),
        T.StructField("peer", T.StringType()),
        T.StructField("authorized", T.BooleanType()),
        T.StructField("service", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("arguments", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}

# Feed payloads. Codes, names and values stay text here; they are cast strictly later,
# so that a bad code can fail its load instead of silently becoming null.
PRODUCTION_PAYLOAD = T.ArrayType(T.StructType([
    T.StructField(name, T.StringType())
    for name in ("D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "D4C", "D4N", "MN", "V")
]))

# Measures are read as number text and cast to 6 decimal places afterwards: reading them
# straight into a decimal type nulls a whole array as soon as one element has more places.
WEATHER_PAYLOAD = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.StringType())),
        T.StructField("et0_fao_evapotranspiration", T.ArrayType(T.StringType())),
    ])),
])

PRICE_PAYLOAD = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([
        T.StructField("VALDATA", T.StringType()),
        T.StructField("VALVALOR", T.StringType()),
    ]))),
])

# Published tables of the warehouse.
RAW_PRODUCTION = T.StructType([
    T.StructField("municipality_id", T.IntegerType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("crop_id", T.IntegerType()),
    T.StructField("crop", T.StringType()),
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", MEASURE),
])
