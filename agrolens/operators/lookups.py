"""Typed lookups over the published views.

Parameters are bound as literal values in column expressions, never spliced into query
text. A lookup is a filter, a sort on the key columns and a limit, which Spark plans as
one top-k (``TakeOrderedAndProject``) after the filters are pushed below the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import match_name

RESULT_CAP = 500


def _doubles(*names: str) -> list:
    return [F.col(n).cast("double").alias(n) for n in names]


def lookup_production(prod_view: DataFrame, municipality: str, crop: str, year: int | None = None,
                      cap: int = RESULT_CAP) -> DataFrame:
    cond = match_name(F.col("municipality"), municipality) & match_name(F.col("crop"), crop)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(int(year)))
    return (prod_view.where(cond)
            .orderBy("year", "municipality", "municipality_id", "crop")
            .limit(cap)
            .select("year", "municipality", "crop", *_doubles("harvested_ha", "produced_t", "yield_kg_ha")))


def lookup_season_rain(season_view: DataFrame, municipality: str, season: int,
                       cap: int = RESULT_CAP) -> DataFrame:
    cond = match_name(F.col("municipality"), municipality) & (F.col("season") == F.lit(int(season)))
    return (season_view.where(cond).orderBy("municipality", "municipality_id").limit(cap)
            .select("municipality", "season", *_doubles("season_rain_mm", "season_et0_mm")))


def lookup_prices(price_view: DataFrame, crop: str, first_year: int, last_year: int,
                  cap: int = RESULT_CAP) -> DataFrame:
    cond = (match_name(F.col("crop"), crop)
            & F.col("year").between(F.lit(int(first_year)), F.lit(int(last_year))))
    return (price_view.where(cond).orderBy("year", "month", "crop_id").limit(cap)
            .select("crop", "year", "month", *_doubles("price_per_bag"), "kg_per_bag"))


def lookup_revenue(revenue: DataFrame, municipality: str, crop: str, year: int,
                   cap: int = RESULT_CAP) -> DataFrame:
    cond = (match_name(F.col("municipality"), municipality) & match_name(F.col("crop"), crop)
            & (F.col("year") == F.lit(int(year))))
    return (revenue.where(cond).orderBy("municipality", "municipality_id", "crop_id").limit(cap)
            .select("municipality", "year", "crop",
                    *_doubles("yield_kg_ha", "harvest_price_per_bag", "revenue_per_ha")))


def result_records(df: DataFrame) -> DataFrame:
    """Rows as JSON records with every decimal turned into a float, for export."""
    cols = [F.col(f.name).cast("double").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
            for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*cols)).alias("record"))
