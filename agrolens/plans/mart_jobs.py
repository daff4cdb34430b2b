"""Jobs that refresh the warehouse on shared storage and return what they published.

Each job writes into a :class:`~agrolens.plans.warehouse.Warehouse` at ``location``; when
no location is given a fresh folder below the session's checkpoint folder is used.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.plans.catalog_jobs import rebuild_catalog_index
from agrolens.plans.dashboards import VIEW_NAMES, Dashboards
from agrolens.plans.model import PublishedMart
from agrolens.plans.refresh import REPORT_COLUMNS
from agrolens.plans.warehouse import BODIES, StopRequested, Warehouse
from agrolens.session import new_work_dir
from agrolens.sources import price_feed
from agrolens.sources.tables import Inputs


def _warehouse(spark: SparkSession, location: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, location or new_work_dir(spark, purpose))


def _refresh_feed(spark: SparkSession, root: str, feed: str, location: str | None,
                  first_year: int = price_feed.DEFAULT_FIRST_YEAR) -> Warehouse:
    """Refresh production and, when asked for, one other feed that depends on it."""
    inputs = Inputs(spark, root)
    wh = _warehouse(spark, location, f"warehouse-{feed}")
    wh.apply("production", wh.pending(inputs.production_bodies, "production"))
    if feed != "production":
        series = inputs.price_series if feed == "prices" else None
        wh.apply(feed, wh.pending(getattr(inputs, BODIES[feed]), feed), series, first_year)
    return wh


def refresh_production(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Replay the production log into raw_production, both dimensions and the fact
    (published together), and return the fact."""
    return _refresh_feed(spark, root, "production", location).table("fact_production")


def municipality_dimension(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_feed(spark, root, "production", location).table("dim_municipality")


def crop_dimension(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _refresh_feed(spark, root, "production", location).table("dim_crop")


def refresh_weather(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Replay the weather log after production and return the season fact."""
    return _refresh_feed(spark, root, "weather", location).table("fact_season_weather")


def refresh_prices(spark: SparkSession, root: str, location: str | None = None,
                   first_year: int = price_feed.DEFAULT_FIRST_YEAR) -> DataFrame:
    """Replay the price log after production and return the monthly price fact."""
    return _refresh_feed(spark, root, "prices", location, first_year).table("fact_monthly_price")


def refresh_warehouse(spark: SparkSession, root: str, location: str | None = None,
                      attempts_per_commit: int | None = None) -> DataFrame:
    """Replay all three fetch logs (production, weather, prices) and return one report row
    per attempt: feed, body_id, slice, outcome, rows_loaded."""
    wh = _warehouse(spark, location, "warehouse")
    inputs = Inputs(spark, root)
    return wh.refresh(inputs, attempts_per_commit=attempts_per_commit,
                      reference={"crop_codes": inputs.crop_codes}).select(*REPORT_COLUMNS)


def refresh_warehouse_resume(spark: SparkSession, root: str, location: str | None = None,
                             stop_after_commits: int = 2, attempts_per_commit: int = 5) -> DataFrame:
    """Run a refresh that is stopped after ``stop_after_commits`` commits, then start it
    again on the same location; the second run resumes after the last committed load and
    finishes with the same tables and report as an uninterrupted run."""
    wh = _warehouse(spark, location, "warehouse-resume")
    inputs = Inputs(spark, root)
    try:
        wh.refresh(inputs, attempts_per_commit=attempts_per_commit, stop_after_commits=stop_after_commits)
    except StopRequested:
        pass
    return Warehouse(spark, wh.location).refresh(inputs, attempts_per_commit=attempts_per_commit)


def incremental_refresh_production(spark: SparkSession, root: str, since: dt.datetime | None = None,
                                   location: str | None = None) -> DataFrame:
    """Bring a production mart built from the attempts fetched before ``since`` up to date
    with the attempts fetched at or after it, rewriting only the touched slices.

    Without ``since`` the split point is the fetch time of the latest successful
    attempt, so the stored mart is built first and the newest load is applied to it.
    """
    inputs = Inputs(spark, root)
    bodies = inputs.production_bodies
    if since is None:
        since = (bodies.where(F.col("http_status") == 200).agg(F.max("fetched_at")).first()[0])
    wh = _warehouse(spark, location, "warehouse-incremental")
    wh.apply("production", wh.pending(bodies.where(F.col("fetched_at") < F.lit(since)), "production"))
    wh = Warehouse(spark, wh.location)
    wh.apply("production", wh.pending(bodies.where(F.col("fetched_at") >= F.lit(since)), "production"))
    return wh.table("fact_production").select("municipality_id", "year", "crop_id",
                                               "harvested_ha", "produced_t", "yield_kg_ha")


def publish_mart_views(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Register the six views and the catalog index of the warehouse at ``location`` as named
    views, and return how many rows each gives when read by name: view, rows.

    The views read the stored tables only. Without a location, a warehouse is first built from
    the logs below ``root``.
    """
    if location is None:
        location = new_work_dir(spark, "warehouse-views")
        refresh_warehouse(spark, root, location)
        rebuild_catalog_index(spark, root, location)
    Dashboards(PublishedMart(spark, location)).register_views()
    counts = [spark.table(name).agg(F.lit(name).alias("view"), F.count("*").alias("rows"))
              for name in (*VIEW_NAMES, "catalog_index")]
    return reduce(DataFrame.unionByName, counts)
