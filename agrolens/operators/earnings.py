"""What a hectare earned, by crop: drivers of change, selling months and records.

All functions start from revenue per hectare, with one row per municipality, crop and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _mean(amount: str) -> Column:
    """Mean as a double; Spark's mean of a decimal is cut to a few places."""
    return F.sum(amount).cast("double") / F.count(amount)


def revenue_change_drivers(revenue: DataFrame) -> DataFrame:
    """Split each change from the year before into a yield part and a price part.

    Each part is the change of one factor times the mean of the other over both years, so the
    two add up to the whole change. A year without the year before it gives no row.
    """
    by_year = Window.partitionBy("municipality_id", "crop_id").orderBy("year")
    own = revenue.select("municipality_id", "crop_id", "year", F.col("yield_kg_ha").cast("double").alias("kg"),
                         (F.col("harvest_price_per_bag").cast("double") / F.col("kg_per_bag")).alias("price"))
    before = F.lag(F.struct("year", "kg", "price")).over(by_year)
    kg, price = F.col("kg"), F.col("price")
    kg_0, price_0 = F.col("before.kg"), F.col("before.price")
    return (own.withColumn("before", before).where(F.col("before.year") == F.col("year") - 1)
            .select("municipality_id", "crop_id", "year",
                    (kg * price - kg_0 * price_0).alias("revenue_change"),
                    ((kg - kg_0) * (price + price_0) / 2).alias("yield_effect"),
                    ((price - price_0) * (kg + kg_0) / 2).alias("price_effect")))


def revenue_seasonality(revenue: DataFrame, seasonality: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """What the average harvest would earn at each month's usual price.

    The usual prices come from :func:`~agrolens.operators.indicators.price_seasonality`, and are
    compared with that of the crop's harvest month. Crops without a harvest month are left out.
    """
    calendar = crop_codes.where("harvest_month IS NOT NULL").select("crop_id", "harvest_month")
    harvests = revenue.groupBy("crop_id").agg(_mean("revenue_per_ha").alias("harvest_revenue_per_ha"))
    at_harvest = seasonality.select("crop_id", F.col("month").alias("harvest_month"),
                                    F.col("mean_price_per_bag").cast("double").alias("_harvest_price"))
    ratio = F.when(F.col("_harvest_price") != 0, F.col("mean_price_per_bag").cast("double") / F.col("_harvest_price"))
    return (seasonality.join(calendar, "crop_id").join(at_harvest, ["crop_id", "harvest_month"], "left")
            .join(harvests, "crop_id", "left").withColumn("price_ratio", ratio)
            .select("crop_id", "crop", "month", "harvest_month", "mean_price_per_bag", "price_ratio",
                    "harvest_revenue_per_ha",
                    (F.col("harvest_revenue_per_ha") * F.col("price_ratio")).alias("revenue_per_ha")))


def crop_earnings_record(revenue: DataFrame) -> DataFrame:
    """How often each crop of a municipality earned most per hectare, its mean and its worst year.

    Only years in which the municipality has at least two crops count. Crops that tie all win.
    """
    same_year = Window.partitionBy("municipality_id", "year")
    compared = (revenue.select("municipality_id", "year", "crop_id", "revenue_per_ha")
                .withColumn("best", F.max("revenue_per_ha").over(same_year))
                .withColumn("crops", F.count("*").over(same_year)).where("crops > 1"))
    return (compared.groupBy("municipality_id", "crop_id")
            .agg(F.count("*").alias("years"), F.count_if(F.col("revenue_per_ha") == F.col("best")).alias("wins"),
                 _mean("revenue_per_ha").alias("mean_revenue_per_ha"),
                 F.min("revenue_per_ha").alias("worst_revenue_per_ha"))
            .select("municipality_id", "crop_id", "years", "wins", (F.col("wins") / F.col("years")).alias("win_share"),
                    "mean_revenue_per_ha", "worst_revenue_per_ha"))
