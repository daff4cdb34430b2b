"""Loading the three fetch logs as streams of arriving bodies.

The three bodies tables are read as file streams, brought to one row shape and unioned,
so one ``foreachBatch`` writer applies each micro-batch to the warehouse: production
attempts first, then weather, then prices, each through the same exact, committed step
as the batch refresh. The warehouse records every committed attempt, so a micro-batch replayed after a restart applies only what was not committed.

Files may arrive in any order. All files that wait at the start of a micro-batch are applied
together, and an attempt that arrives after a later one takes its place in the history of its slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.plans.warehouse import Warehouse
from agrolens.session import new_work_dir
from agrolens.sources import price_feed
from agrolens.sources.tables import read_table
from agrolens.streaming.requests import read_stream

COLUMNS = {
    "production": ["body_id", "requested_year", "batch_id", "request_url", "fetched_at", "http_status", "body"],
    "weather": ["body_id", "municipality_id", "start_date", "end_date", "fetched_at", "http_status", "body"],
    "prices": ["body_id", "series_id", "fetched_at", "http_status", "body"],
}
TABLE = {"production": "production_bodies", "weather": "weather_bodies", "prices": "price_bodies"}
ALL = ["body_id", "fetched_at", "http_status", "body", "requested_year", "batch_id", "request_url",
       "municipality_id", "start_date", "end_date", "series_id"]
TYPES = {"requested_year": "int", "batch_id": "bigint", "request_url": "string", "municipality_id": "int",
         "start_date": "date", "end_date": "date", "series_id": "string"}


def _shaped(df: DataFrame, feed: str) -> DataFrame:
    cols = [F.lit(feed).alias("feed")]
    for c in ALL:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(TYPES[c]).alias(c))
    return df.select(*cols)


def stream_feed_loads(spark: SparkSession, root: str, location: str | None = None,
                      first_year: int = price_feed.DEFAULT_FIRST_YEAR,
                      files_per_batch: int | None = None) -> DataFrame:
    """Apply the fetch logs as they arrive and return the report of every attempt.

    ``files_per_batch`` bounds the files of each log in one micro-batch. Leave it unset unless
    production files are known to arrive before the weather and price files that need them.
    """
    location = location or new_work_dir(spark, "feed-stream")
    warehouse = Warehouse(spark, f"{location}/warehouse")
    series = read_table(spark, root, "price_series")
    arrivals = None
    for feed in TABLE:
        shaped = _shaped(read_stream(spark, root, TABLE[feed], files_per_batch), feed)
        arrivals = shaped if arrivals is None else arrivals.unionByName(shaped)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = {feed: batch.where(F.col("feed") == feed).select(*COLUMNS[feed]) for feed in TABLE}
            for feed, bodies in arrived.items():
                warehouse.apply(feed, warehouse.pending(bodies, feed), series if feed == "prices" else None, first_year)
        finally:
            batch.unpersist()

    query = (arrivals.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{location}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return warehouse.report()
