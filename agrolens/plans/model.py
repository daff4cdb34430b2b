"""The warehouse as lazy DataFrames computed from the fetch logs in one plan.

:class:`Mart` gives the raw tables, dimensions and facts that a full refresh publishes,
without writing anything, so reports and views can be planned (and optimised by
Catalyst) end to end. Jobs that must persist their results use
:class:`agrolens.plans.warehouse.Warehouse`, which is built on the same functions, and
:class:`PublishedMart` reads what such a job published.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agrolens.operators import mart
from agrolens.operators.timeline import is_current
from agrolens.plans.warehouse import Warehouse
from agrolens.sources import price_feed, production_feed, weather_feed
from agrolens.sources.tables import Inputs


class Mart:
    """Lazy raw tables, dimensions and facts over the input tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, first_year: int = price_feed.DEFAULT_FIRST_YEAR,
                 materialize: bool = False):
        """With ``materialize``, the parsed rows, dimensions and facts are checkpointed on
        first use, for jobs that read them many times."""
        self.spark = spark
        self.root = root
        self.inputs = Inputs(spark, root)
        self.first_year = first_year
        self.materialize = materialize

    def _kept(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        from agrolens.functions.plan import cut_lineage

        return cut_lineage(df)

    # fetch timelines (one row per attempt) and parsed rows of every successful load
    @cached_property
    def production_attempts(self) -> DataFrame:
        return production_feed.attempts(self.inputs.production_bodies)

    @cached_property
    def weather_attempts(self) -> DataFrame:
        return weather_feed.attempts(self.inputs.weather_bodies)

    @cached_property
    def price_attempts(self) -> DataFrame:
        return price_feed.attempts(self.inputs.price_bodies, self.inputs.price_series, self.first_year)

    @cached_property
    def production_rows(self) -> DataFrame:
        return self._kept(production_feed.rows(self.production_attempts))

    @cached_property
    def weather_rows(self) -> DataFrame:
        return self._kept(weather_feed.rows(self.weather_attempts))

    @cached_property
    def price_rows(self) -> DataFrame:
        return self._kept(price_feed.rows(self.price_attempts))

    # raw tables after the last load
    @cached_property
    def raw_production(self) -> DataFrame:
        return self.production_rows.where(is_current())

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.weather_rows.where(is_current())

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self.price_rows.where(is_current())

    # dimensions and facts
    @cached_property
    def dim_municipality(self) -> DataFrame:
        return self._kept(mart.municipality_dimension(self.production_rows))

    @cached_property
    def dim_crop(self) -> DataFrame:
        return self._kept(mart.crop_dimension(self.production_rows))

    @cached_property
    def fact_production(self) -> DataFrame:
        return self._kept(mart.production_fact(self.production_rows))

    @cached_property
    def fact_season_weather(self) -> DataFrame:
        return self._kept(mart.season_fact(self.weather_rows))

    @cached_property
    def fact_monthly_price(self) -> DataFrame:
        return self._kept(mart.monthly_price_fact(self.price_rows))

    @cached_property
    def crop_codes(self) -> DataFrame:
        return self.inputs.crop_codes


class PublishedMart:
    """The tables that the last refresh published at ``location``, under the same names as in
    :class:`Mart`. The fetch logs are not read."""

    TABLES = ("raw_production", "raw_weather", "raw_prices", "dim_municipality", "dim_crop", "fact_production",
              "fact_season_weather", "fact_monthly_price", "crop_codes", "catalog_index")

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.state = Warehouse(spark, location).state()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise AttributeError(name)
        return self.state.table(name)
