"""Refreshing the warehouse from the fetch logs of the three feeds.

:func:`advance` applies a batch of new fetch attempts of one feed to a stored state and returns
what to add to it, plus one report row per attempt. Raw rows are never changed: each names
the load that wrote it, and a small table of all loads tells during which interval a load held its
slice. An attempt that arrives after later ones of its slice therefore takes its place in the
history by itself. Mart rows are recomputed only for keys of the slices that were loaded.

The outcome does not depend on how the log is split into batches, nor on their order, so the same
function serves a full refresh (empty state, whole log), an incremental refresh, a resumed refresh
and each micro-batch of a stream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.cleaning import clean_place_name, growing_season
from agrolens.functions.plan import cut_lineage
from agrolens.operators import mart
from agrolens.operators.timeline import is_current, last_present, with_validity
from agrolens.schemas import MEASURE
from agrolens.sources import price_feed, production_feed, weather_feed

FEEDS = ("production", "weather", "prices")

# Columns of the stored raw tables: the published raw columns plus the load that wrote
# each row (slice, body_id, fetched_at) and its load time. Rows of replaced loads stay.
STORED_RAW = {
    "production": ["requested_year", "batch_id", "body_id", "fetched_at",
                   *production_feed.RAW_COLUMNS, "value_text", "ingested_at"],
    "weather": ["body_id", "fetched_at", *weather_feed.RAW_COLUMNS, "ingested_at"],
    "prices": ["body_id", "fetched_at", *price_feed.RAW_COLUMNS, "ingested_at"],
}
SLICES = {"production": production_feed.SLICE, "weather": weather_feed.SLICE,
          "prices": price_feed.SLICE}
FACTS = {"production": "fact_production", "weather": "fact_season_weather",
         "prices": "fact_monthly_price"}
RAWS = {"production": "raw_production", "weather": "raw_weather", "prices": "raw_prices"}
LOADS = {"production": "loads_production", "weather": "loads_weather", "prices": "loads_prices"}
REPORT_COLUMNS = ["feed", "body_id", "slice", "outcome", "rows_loaded"]


@dataclass(frozen=True)
class MartState:
    """One version of the warehouse: the folders of each table, read when they are asked for."""

    spark: SparkSession
    folders: dict[str, list[str]]

    def get(self, name: str) -> DataFrame | None:
        """The table as it is stored, or ``None``."""
        return self.spark.read.parquet(*self.folders[name]) if self.folders.get(name) else None

    def table(self, name: str) -> DataFrame:
        """A published table; of a raw table the rows that no later load has replaced."""
        if not self.folders.get(name):
            raise KeyError(f"table {name} has not been published")
        feed = next((feed for feed, raw in RAWS.items() if raw == name), None)
        return self.current_rows(feed) if feed else self.get(name)

    def raw_rows(self, feed: str) -> DataFrame:
        """Rows of every load with the interval in which they were part of the raw table."""
        return dated_rows(feed, self.get(RAWS[feed]), self.get(LOADS[feed]))

    def current_rows(self, feed: str) -> DataFrame:
        """The raw table as the latest loads of all slices leave it."""
        return self.raw_rows(feed).where(is_current()).select(*STORED_RAW[feed])


def dated_rows(feed: str, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``loaded_at`` and ``valid_until`` to raw rows from the table of successful loads."""
    intervals = with_validity(loads.withColumn("ok", F.lit(True)), SLICES[feed]).select(
        *SLICES[feed], "body_id", "loaded_at", "valid_until")
    return rows.join(intervals, [*SLICES[feed], "body_id"])


def _slice_text(feed: str) -> F.Column:
    if feed == "production":
        return F.concat_ws("/", F.col("requested_year").cast("string"), F.col("batch_id").cast("string"))
    if feed == "weather":
        return F.col("municipality_id").cast("string")
    return F.col("series_id")


def report_rows(feed: str, timeline: DataFrame) -> DataFrame:
    """One report row per attempt: feed, body_id, slice, outcome, rows_loaded."""
    return timeline.select(
        F.lit(feed).alias("feed"), "body_id", _slice_text(feed).alias("slice"),
        F.when(F.col("ok"), F.lit("loaded")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"))


def timeline_of(feed: str, bodies: DataFrame, series: DataFrame | None = None,
                first_year: int = price_feed.DEFAULT_FIRST_YEAR) -> DataFrame:
    if feed == "production":
        return production_feed.attempts(bodies)
    if feed == "weather":
        return weather_feed.attempts(bodies)
    return price_feed.attempts(bodies, series, first_year)


def rows_of(feed: str, timeline: DataFrame) -> DataFrame:
    if feed == "production":
        return production_feed.rows(timeline)
    if feed == "weather":
        return weather_feed.rows(timeline)
    return price_feed.rows(timeline)


def _keyed(feed: str, rows: DataFrame) -> tuple[DataFrame, list[str], list[F.Column]]:
    """Rows that take part in the feed's fact, with the fact key and its aggregates."""
    if feed == "production":
        keyed = rows.where(F.col("municipality_id").isNotNull() & F.col("year").isNotNull()
                           & F.col("crop_id").isNotNull())
        return keyed, mart.PRODUCTION_KEY, [
            F.max(F.when(F.col("variable_id") == production_feed.HARVESTED_AREA, F.col("value"))).alias("harvested_ha"),
            F.max(F.when(F.col("variable_id") == production_feed.QUANTITY, F.col("value"))).alias("produced_t"),
            F.max(F.when(F.col("variable_id") == production_feed.YIELD, F.col("value"))).alias("yield_kg_ha"),
        ]
    if feed == "weather":
        keyed = (rows.withColumn("season", growing_season(F.col("date")))
                 .where(F.col("season").isNotNull() & F.col("municipality_id").isNotNull()))
        return keyed, mart.SEASON_KEY, [
            F.sum("rain_mm").cast(MEASURE).alias("season_rain_mm"),
            F.sum("et0_mm").cast(MEASURE).alias("season_et0_mm"),
        ]
    keyed = (rows.where(F.col("price").isNotNull() & F.col("crop_id").isNotNull())
             .withColumn("year", F.year("date")).withColumn("month", F.month("date")))
    return keyed, mart.PRICE_KEY, [
        F.round(F.avg("price"), 6).cast(MEASURE).alias("price_per_bag"),
        F.max("kg_per_bag").alias("kg_per_bag"),
    ]


@dataclass
class Changes:
    """What a batch of attempts adds to the warehouse: rows to append, and mart rows that replace those
    with the same key."""

    appended: dict[str, DataFrame]
    upserted: dict[str, DataFrame]
    report: DataFrame


def _of_touched(rows: DataFrame, touched: DataFrame | None, key: list[str]) -> DataFrame:
    """The rows whose key the touched slices ever held; all rows when every slice is new."""
    return rows if touched is None else rows.join(touched.select(*key).distinct(), key, "left_semi")


def advance(feed: str, state: MartState, bodies: DataFrame, load_time: dt.datetime,
            series: DataFrame | None = None,
            first_year: int = price_feed.DEFAULT_FIRST_YEAR,
            check: bool = True) -> Changes:
    """Apply the fetch attempts in ``bodies``, none of which ``state`` knows, in their place.

    Raises :class:`~agrolens.operators.mart.LoadRejected` when a rule that must stop the
    load is broken: two names for one code after some load (production), a weather
    municipality or a priced crop without a dimension row. Nothing is returned then, so
    the caller publishes nothing.
    """
    slice_cols = SLICES[feed]
    # Parse the batch once: the attempts with their parsed payloads are written to the
    # shared folder, and every table of the step is derived from that copy.
    timeline = cut_lineage(timeline_of(feed, bodies, series, first_year))
    # A repeated attempt ends where it begins, so it adds nothing.
    loaded = timeline.where("ok AND valid_until > loaded_at")
    new_loads = loaded.select(*slice_cols, "body_id", "fetched_at")
    new_rows = cut_lineage(rows_of(feed, loaded).withColumn("ingested_at", F.lit(load_time).cast("timestamp"))
                           .select(*STORED_RAW[feed]))
    if state.get(RAWS[feed]) is None:
        all_rows, touched = dated_rows(feed, new_rows, new_loads), None
    else:
        all_rows = dated_rows(feed, state.get(RAWS[feed]).unionByName(new_rows),
                              state.get(LOADS[feed]).unionByName(new_loads))
        touched = all_rows.join(new_loads.select(*slice_cols).distinct(), slice_cols, "left_semi")

    upserted = {}
    if feed == "production":
        if check:
            suspects = _of_touched(all_rows, touched, ["municipality_id"])
            mart.require_no_rows(mart.name_conflicts(suspects),
                                 "two names for one code in raw production")
        named = (all_rows.where(F.col("municipality_id").isNotNull())
                 .withColumn("municipality", clean_place_name(F.col("municipality")))
                 .where(F.col("municipality").isNotNull()))
        names = last_present(_of_touched(named, touched, ["municipality_id"]), ["municipality_id"],
                             [F.max("municipality").alias("municipality")])
        stored = state.get("dim_municipality")
        if stored is None:
            upserted["dim_municipality"] = names.withColumn("state", F.lit(mart.DEFAULT_STATE))
        else:
            upserted["dim_municipality"] = names.join(stored.select("municipality_id", "state"), "municipality_id",
                                                      "left").fillna({"state": mart.DEFAULT_STATE})
        crops = all_rows.where(F.col("crop_id").isNotNull() & F.col("crop").isNotNull())
        upserted["dim_crop"] = last_present(_of_touched(crops, touched, ["crop_id"]), ["crop_id"],
                                            [F.max("crop").alias("crop")])
    elif check:
        if feed == "weather":
            dim = state.get("dim_municipality")
            codes = new_loads.select("municipality_id").distinct()
            orphans = codes if dim is None else codes.join(dim, "municipality_id", "left_anti")
            mart.require_no_rows(orphans, "weather load for a municipality without a dimension row")
        else:
            dim = state.get("dim_crop")
            codes = new_rows.where(F.col("price").isNotNull()).select("crop_id").distinct()
            orphans = codes if dim is None else codes.join(dim, "crop_id", "left_anti")
            mart.require_no_rows(orphans, "price load for a crop without a dimension row")

    keyed, key, aggs = _keyed(feed, all_rows)
    if touched is not None:
        touched = _keyed(feed, touched)[0]
    upserted[FACTS[feed]] = last_present(_of_touched(keyed, touched, key), key, aggs)
    return Changes({RAWS[feed]: new_rows, LOADS[feed]: new_loads}, upserted, report_rows(feed, timeline))
