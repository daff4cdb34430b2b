"""What the fetch logs say about the trust and the gaps of the stored data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import growing_season

PRODUCTION_YEARS = (2013, 2023)
WEATHER_DATES = (dt.date(2012, 1, 1), dt.date(2023, 12, 31))


def production_revisions(production_rows: DataFrame) -> DataFrame:
    """Figures whose first and last published values differ.

    ``production_rows`` holds the rows of every successful load. A load publishes, for each
    figure it has a row of, the largest value given. A load without the figure does not count.
    """
    figure = ["municipality_id", "year", "crop_id", "variable_id"]
    releases = production_rows.groupBy(*figure, "loaded_at").agg(F.max("value").alias("value"))
    # Structs, because the extremes must keep values that are null.
    value = F.struct("value")
    compared = releases.groupBy(*figure).agg(
        F.count("*").alias("releases"),
        F.min_by(value, "loaded_at")["value"].alias("first_value"),
        F.max_by(value, "loaded_at")["value"].alias("last_value"))
    first, last = F.col("first_value"), F.col("last_value")
    return (compared.where(~first.eqNullSafe(last))
            .withColumn("change", F.when(first != 0, last.cast("double") / first.cast("double") - 1)))


def _state(attempts: DataFrame, slice_columns: list[str], complete: Column) -> DataFrame:
    """How often each slice was fetched, whether any load succeeded, and how the last attempt ended."""
    last = F.struct("ok", "rows_loaded", F.coalesce(complete, F.lit(False)).alias("complete"))
    return attempts.groupBy(*slice_columns).agg(
        F.count("*").alias("attempts"), F.max("ok").alias("ever_loaded"), F.max_by(last, "loaded_at").alias("last"))


def refetch_plan(production: DataFrame, weather: DataFrame, prices: DataFrame, sites: DataFrame,
                 series: DataFrame, years: tuple[int, int] = PRODUCTION_YEARS,
                 dates: tuple[dt.date, dt.date] = WEATHER_DATES) -> DataFrame:
    """Slices to fetch again, with the first reason that applies.

    The first three tables are the feeds' attempts. Expected are every production batch in every
    one of ``years``, every weather site with all ``dates``, and every price series.
    """
    in_range = F.array_distinct(F.filter(F.transform("days.time", lambda day: day.try_cast("date")),
                                         lambda day: day.between(*map(F.lit, dates))))
    whole = F.size(in_range) == (dates[1] - dates[0]).days + 1
    batches = (production.select("batch_id").distinct()
               .select(F.explode(F.sequence(*map(F.lit, years))).alias("requested_year"), "batch_id"))
    feeds = [
        ("production", batches, production, ["requested_year", "batch_id"], F.lit(True)),
        ("weather", sites.select("municipality_id").distinct(), weather, ["municipality_id"], whole),
        ("prices", series.select("series_id").distinct(), prices, ["series_id"], F.lit(True)),
    ]
    plan = None
    for feed, expected, attempts, key, complete in feeds:
        reason = (F.when(F.col("attempts").isNull(), "never_fetched")
                  .when(~F.col("ever_loaded"), "never_loaded")
                  .when(~F.col("last.ok"), "last_failed")
                  .when(F.col("last.rows_loaded") == 0, "no_rows")
                  .when(~F.col("last.complete"), "incomplete"))
        part = (expected.join(_state(attempts, key, complete), key, "left")
                .select(F.lit(feed).alias("feed"), F.concat_ws("/", *[F.col(c).cast("string") for c in key]).alias("slice"),
                        reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
                .where(F.col("reason").isNotNull()))
        plan = part if plan is None else plan.unionByName(part)
    return plan


def stale_mart_rows(mart) -> DataFrame:
    """Keys of fact rows that the current raw tables would no longer produce.

    ``mart`` is a :class:`~agrolens.plans.model.Mart` or what a refresh published.
    """
    season = growing_season(F.col("date"))
    supported = [
        ("production", mart.fact_production, mart.raw_production, ["municipality_id", "crop_id", "year"]),
        ("season_weather", mart.fact_season_weather.withColumnRenamed("season", "year"),
         mart.raw_weather.select("municipality_id", season.alias("year")), ["municipality_id", "year"]),
        ("monthly_price", mart.fact_monthly_price,
         mart.raw_prices.where("price IS NOT NULL").select("crop_id", F.year("date").alias("year"),
                                                           F.month("date").alias("month")),
         ["crop_id", "year", "month"]),
    ]
    stale = None
    for fact, rows, raw, key in supported:
        part = rows.join(raw.select(*key).distinct(), key, "left_anti").select(
            F.lit(fact).alias("fact"),
            *[(F.col(c) if c in key else F.lit(None)).cast("int").alias(c)
              for c in ("municipality_id", "crop_id", "year", "month")])
        stale = part if stale is None else stale.unionByName(part)
    return stale
