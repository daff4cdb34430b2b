"""Dimensions and facts of the mart, built from raw rows that carry replay intervals.

Every builder returns the table as it stands after the last load: keys ever loaded are
kept (upserts never delete), and each key holds the value it had when it was last
present in raw (see :mod:`agrolens.operators.timeline`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import DEFAULT_STATE, clean_place_name, growing_season, half_up
from agrolens.operators.timeline import coexisting_values, last_present
from agrolens.schemas import MEASURE
from agrolens.sources.production_feed import HARVESTED_AREA, QUANTITY, YIELD

PRODUCTION_KEY = ["municipality_id", "year", "crop_id"]
SEASON_KEY = ["municipality_id", "season"]
PRICE_KEY = ["crop_id", "year", "month"]


class LoadRejected(RuntimeError):
    """A load violates a rule that must stop it; nothing is published."""


def _measure(variable_id: int) -> F.Column:
    return F.max(F.when(F.col("variable_id") == variable_id, F.col("value")))


def production_fact(prod_rows: DataFrame) -> DataFrame:
    """Pivot three variables per municipality, year and crop (one pass, maximum wins)."""
    keyed = prod_rows.where(F.col("municipality_id").isNotNull() & F.col("year").isNotNull()
                            & F.col("crop_id").isNotNull())
    return last_present(keyed, PRODUCTION_KEY, [
        _measure(HARVESTED_AREA).alias("harvested_ha"),
        _measure(QUANTITY).alias("produced_t"),
        _measure(YIELD).alias("yield_kg_ha"),
    ])


def municipality_names(prod_rows: DataFrame) -> DataFrame:
    """Raw production rows reduced to (municipality_id, cleaned name) with intervals."""
    return (prod_rows.where(F.col("municipality_id").isNotNull())
            .select("municipality_id", clean_place_name(F.col("municipality")).alias("municipality"),
                    "loaded_at", "valid_until"))


def crop_names(prod_rows: DataFrame) -> DataFrame:
    return (prod_rows.where(F.col("crop_id").isNotNull())
            .select("crop_id", "crop", "loaded_at", "valid_until"))


def municipality_dimension(prod_rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Codes ever loaded with their latest cleaned name; a new code gets state 'RS', an
    existing code keeps its stored state."""
    names = municipality_names(prod_rows).where(F.col("municipality").isNotNull())
    dim = last_present(names, ["municipality_id"], [F.max("municipality").alias("municipality")])
    if stored is None:
        return dim.withColumn("state", F.lit(DEFAULT_STATE))
    return (dim.join(stored.select("municipality_id", F.col("state").alias("_stored_state")),
                     "municipality_id", "left")
            .withColumn("state", F.coalesce("_stored_state", F.lit(DEFAULT_STATE)))
            .drop("_stored_state"))


def crop_dimension(prod_rows: DataFrame) -> DataFrame:
    """Crop codes ever loaded with the name exactly as last given."""
    names = crop_names(prod_rows).where(F.col("crop").isNotNull())
    return last_present(names, ["crop_id"], [F.max("crop").alias("crop")])


def name_conflicts(prod_rows: DataFrame) -> DataFrame:
    """Codes that held two names at the same time in raw after some load.

    Returns (rule, code) rows; any row must stop the production load.
    """
    muni = (coexisting_values(municipality_names(prod_rows), "municipality_id", "municipality")
            .select(F.lit("municipality_names").alias("rule"), F.col("municipality_id").alias("code")))
    crop = (coexisting_values(crop_names(prod_rows), "crop_id", "crop")
            .select(F.lit("crop_names").alias("rule"), F.col("crop_id").alias("code")))
    return muni.unionByName(crop)


def require_no_rows(df: DataFrame, message: str) -> None:
    """Raise :class:`LoadRejected` if ``df`` has any row (reads at most a few rows)."""
    sample = df.limit(5).collect()
    if sample:
        raise LoadRejected(f"{message}: {[r.asDict() for r in sample]}")


def season_fact(weather_rows: DataFrame) -> DataFrame:
    """Growing-season totals of rain and evapotranspiration (October to March).

    Sums skip nulls and are null when every value is null; a date listed twice counts
    twice; partial seasons stay.
    """
    dated = (weather_rows.withColumn("season", growing_season(F.col("date")))
             .where(F.col("season").isNotNull() & F.col("municipality_id").isNotNull()))
    return last_present(dated, SEASON_KEY, [
        F.sum("rain_mm").cast(MEASURE).alias("season_rain_mm"),
        F.sum("et0_mm").cast(MEASURE).alias("season_et0_mm"),
    ])


def monthly_price_fact(price_rows: DataFrame) -> DataFrame:
    """Mean price per crop and month across series (6 places, half-up) and the largest
    bag weight; only points with a price take part."""
    priced = (price_rows.where(F.col("price").isNotNull() & F.col("crop_id").isNotNull())
              .withColumn("year", F.year("date")).withColumn("month", F.month("date")))
    return last_present(priced, PRICE_KEY, [
        half_up(F.avg("price"), 6).cast(MEASURE).alias("price_per_bag"),
        F.max("kg_per_bag").alias("kg_per_bag"),
    ])
