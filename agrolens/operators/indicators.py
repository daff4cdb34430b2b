"""Published views and dashboard indicators over the mart.

Views are star joins of a fact to its dimensions. Dimensions are small, so adaptive
execution turns those joins into broadcast hash joins from the measured sizes at run
time; the facts are never shuffled for them. Orderings that a dashboard needs add the
key columns so that ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOYBEAN = 40124


def production_view(fact: DataFrame, dim_municipality: DataFrame, dim_crop: DataFrame) -> DataFrame:
    return (fact.join(dim_municipality, "municipality_id").join(dim_crop, "crop_id")
            .select("year", "municipality_id", "municipality", "state", "crop_id", "crop",
                    "harvested_ha", "produced_t", "yield_kg_ha"))


def season_weather_view(fact: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    return (fact.join(dim_municipality.select("municipality_id", "municipality"), "municipality_id")
            .select("municipality_id", "municipality", "season", "season_rain_mm", "season_et0_mm"))


def monthly_price_view(fact: DataFrame, dim_crop: DataFrame) -> DataFrame:
    return (fact.join(dim_crop, "crop_id")
            .select("crop_id", "crop", "year", "month", "price_per_bag", "kg_per_bag"))


def rain_vs_yield(season_view: DataFrame, fact_production: DataFrame, crop_id: int = SOYBEAN) -> DataFrame:
    """Season rain next to the crop's yield of the same harvest year."""
    crop_yield = (fact_production.where(F.col("crop_id") == crop_id)
                  .select("municipality_id", F.col("year").alias("season"), "yield_kg_ha"))
    return (season_view.join(crop_yield, ["municipality_id", "season"])
            .select("municipality_id", "municipality", F.col("season").alias("year"),
                    "season_rain_mm", "yield_kg_ha")
            .orderBy("municipality", "year", "municipality_id"))


def revenue_per_hectare(prod_view: DataFrame, fact_monthly_price: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """Yield in bags times the crop's price in its harvest month of the same year.

    The product of two 6-place decimals is exact; dividing it at 17 places before the
    half-up rounding to cents keeps exact ties (1337 kg x 180.30 / 60 = 4017.685 -> 4017.69).
    """
    calendar = crop_codes.where(F.col("harvest_month").isNotNull()).select("crop_id", "harvest_month")
    prices = fact_monthly_price.select("crop_id", "year", F.col("month").alias("harvest_month"),
                                       F.col("price_per_bag").alias("harvest_price_per_bag"), "kg_per_bag")
    product = (F.col("yield_kg_ha") * F.col("harvest_price_per_bag")).cast("decimal(28,12)")
    revenue = F.round(product / F.col("kg_per_bag").cast("decimal(4,0)"), 2).cast("decimal(18,2)")
    return (prod_view.where(F.col("yield_kg_ha").isNotNull())
            .join(calendar, "crop_id")
            .join(prices, ["crop_id", "year", "harvest_month"])
            .select("municipality_id", "municipality", "year", "crop", "crop_id", "yield_kg_ha",
                    "harvest_price_per_bag", "kg_per_bag", revenue.alias("revenue_per_ha")))


def price_seasonality(price_view: DataFrame) -> DataFrame:
    return (price_view.where(F.col("price_per_bag").isNotNull())
            .groupBy("crop_id", "crop", "month")
            .agg(F.round(F.avg("price_per_bag"), 2).cast("decimal(18,2)").alias("mean_price_per_bag"))
            .orderBy("crop", "month", "crop_id"))


def latest_year(prod_view: DataFrame) -> DataFrame:
    """Rows of the most recent year (over all crops, null measures included).

    The maximum is a scalar subquery: planned as its own small job whose single value
    filters the scan, instead of a window over the whole view.
    """
    return prod_view.where(F.col("year") == prod_view.select(F.max("year")).scalar())


def production_trend(prod_view: DataFrame) -> DataFrame:
    return (prod_view.groupBy("year", "crop").agg(F.sum("produced_t").alias("produced_t"))
            .orderBy("year", "crop"))


def yield_trend(prod_view: DataFrame) -> DataFrame:
    return (prod_view.where(F.col("yield_kg_ha").isNotNull()).groupBy("year", "crop")
            .agg(F.avg("yield_kg_ha").cast("double").alias("yield_kg_ha"))
            .orderBy("year", "crop"))


def revenue_trend(revenue: DataFrame) -> DataFrame:
    return (revenue.groupBy("year", "crop")
            .agg(F.round(F.avg("revenue_per_ha"), 0).cast("decimal(18,0)").alias("revenue_per_ha"))
            .orderBy("year", "crop"))


def top_producers(latest: DataFrame, dim_crop: DataFrame, crop_id: int = SOYBEAN, n: int = 10) -> DataFrame:
    """The ``n`` municipality names with the most tonnes of the crop (top-k, not a sort)."""
    name = dim_crop.where(F.col("crop_id") == crop_id).select("crop")
    return (latest.join(name, "crop", "left_semi").where(F.col("produced_t").isNotNull())
            .groupBy("municipality").agg(F.sum("produced_t").alias("produced_t"))
            .orderBy(F.col("produced_t").desc(), F.col("municipality").asc())
            .limit(n))

