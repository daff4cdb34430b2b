"""Weather sites compared with the sites around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage


def _chord(a: str, b: str) -> Column:
    """Straight distance through the unit sphere, which grows with the great-circle distance."""
    return F.sqrt(sum((F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in "xyz"))


def nearest_sites(sites: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other sites nearest to each site on a sphere: municipality_id, neighbour_id.

    Equal distances go to the smaller id; fewer sites give all others. Sites without an id or a coordinate
    take no part. Sites meet in cells of a grid through the sphere. All partners within one cell width
    lie in the adjacent cells, so a site with ``k`` of them is done; the others go on with cells twice
    as wide. The first width follows from how densely the sites lie.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    at = F.struct((F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
                  F.sin(latitude).alias("z"))
    placed = cut_lineage(sites.where("municipality_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
                         .groupBy("municipality_id").agg(F.min(at).alias("at")))
    spans = [F.max(f"at.{axis}") - F.min(f"at.{axis}") for axis in "xyz"]
    n, *extents = placed.agg(F.count("*"), *spans).first()
    if n < 2:
        return placed.select("municipality_id", F.col("municipality_id").alias("neighbour_id")).where("false")
    widest = sorted(extents)[1:]
    width = max((widest[0] * widest[1] * (k + 1) / n) ** 0.5, widest[1] / n, 1e-9)

    open_sites, found = placed, None
    nearest = Window.partitionBy("municipality_id").orderBy("distance", "neighbour_id")
    while True:
        cell = lambda axis, step=0: (F.floor(F.col(f"at.{axis}") / width) + step).cast("long")
        steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        asked = open_sites
        for axis in "xyz":
            asked = asked.withColumn("step", F.explode(steps)).withColumn(f"c{axis}", cell(axis, F.col("step")))
        stored = placed.select(F.col("municipality_id").alias("neighbour_id"), F.col("at").alias("there"),
                               *[cell(axis).alias(f"c{axis}") for axis in "xyz"])
        last = width >= 2  # no two sites lie further apart
        near = (asked.join(stored, ["cx", "cy", "cz"]).where("municipality_id <> neighbour_id")
                .withColumn("distance", _chord("at", "there")).where(F.lit(last) | (F.col("distance") <= width))
                .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k))
        near = cut_lineage(near.select("municipality_id", "neighbour_id", "place"))
        done = near.where(F.col("place") == min(k, n - 1)).select("municipality_id")
        part = near.join(done, "municipality_id", "left_semi").select("municipality_id", "neighbour_id")
        found = part if found is None else found.unionByName(part)
        open_sites = cut_lineage(open_sites.join(done, "municipality_id", "left_anti"))
        if last or open_sites.isEmpty():
            return found
        width *= 2


def neighbour_rain_check(sites: DataFrame, fact_season_weather: DataFrame, k: int = 5) -> DataFrame:
    """Season rain of every site beside the mean of its nearest sites, to find faulty weather series.

    Only neighbours with rain in the same season count. The ratio is null without any, or when
    their mean is zero.
    """
    rain = fact_season_weather.where("season_rain_mm IS NOT NULL").select(
        "municipality_id", "season", F.col("season_rain_mm").cast("double").alias("season_rain_mm"))
    own = rain.join(sites.select(F.col("municipality_id").cast("int").alias("municipality_id")).distinct(),
                    "municipality_id", "left_semi")
    around = (nearest_sites(sites, k).join(rain.withColumnsRenamed({"municipality_id": "neighbour_id"}), "neighbour_id")
              .groupBy("municipality_id", "season")
              .agg(F.count("*").cast("int").alias("neighbours"), F.avg("season_rain_mm").alias("neighbour_rain_mm")))
    return (own.join(around, ["municipality_id", "season"], "left")
            .select("municipality_id", "season", "season_rain_mm", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    "neighbour_rain_mm", F.try_divide("season_rain_mm", "neighbour_rain_mm").alias("ratio")))
