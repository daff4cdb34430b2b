"""Agronomic and market indicators over the facts and raw tables.

Statistics per group are computed with grouped aggregations (partial on the map side)
and joined back to the rows when a row needs its group's statistic; windows are only
used where order matters (runs of dry days, rolling sums, per-group top-k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.cleaning import growing_season


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def exact_ratio(num: Column, den: Column, scale: int, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` for non-negative decimals of ``scale``
    places, computed on integers so that exact ties always round up. Null when den is 0."""
    n = (num * F.lit(10 ** scale)).cast("decimal(38,0)")
    d = (den * F.lit(10 ** scale)).cast("decimal(38,0)")
    a = (n * F.lit(2 * 10 ** places) + d).cast("decimal(38,0)")
    b = (d * F.lit(2)).cast("decimal(38,0)")
    whole = ((a - a % b) / b).cast("decimal(38,0)")  # exact: a - a % b is a multiple of b
    return F.when(d != 0, (whole / F.lit(10 ** places)).cast(f"decimal(18,{places})"))


def season_rain_anomaly(fact_season: DataFrame, gaps: DataFrame) -> DataFrame:
    complete = gaps.where(F.col("days_present") == F.col("expected_days")).select("municipality_id", "season")
    seasons = (fact_season.join(complete, ["municipality_id", "season"], "left_semi")
               .where(F.col("season_rain_mm").isNotNull())
               .select("municipality_id", "season", _d("season_rain_mm").alias("season_rain_mm")))
    means = seasons.groupBy("municipality_id").agg(F.avg("season_rain_mm").alias("mean_rain_mm"))
    return (seasons.join(means, "municipality_id")
            .withColumn("anomaly_mm", F.col("season_rain_mm") - F.col("mean_rain_mm"))
            .withColumn("ratio", F.when(F.col("mean_rain_mm") != 0,
                                        F.col("season_rain_mm") / F.col("mean_rain_mm"))))


def yield_anomaly(fact_production: DataFrame) -> DataFrame:
    rows = (fact_production.where(F.col("yield_kg_ha").isNotNull())
            .select("municipality_id", "crop_id", "year", _d("yield_kg_ha").alias("yield_kg_ha")))
    stats = (rows.groupBy("municipality_id", "crop_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("yield_kg_ha").alias("mean_yield"),
                  F.stddev_samp("yield_kg_ha").alias("_sd")))
    return (rows.join(stats, ["municipality_id", "crop_id"])
            .withColumn("sd_yield", F.when(F.col("n") >= 3, F.col("_sd")))
            .withColumn("z", F.when(F.col("sd_yield") != 0,
                                    (F.col("yield_kg_ha") - F.col("mean_yield")) / F.col("sd_yield")))
            .select("municipality_id", "crop_id", "year", "yield_kg_ha", "n", "mean_yield", "sd_yield", "z"))


def drought_yield_loss(fact_production: DataFrame, year: int = 2022) -> DataFrame:
    rows = fact_production.where(F.col("yield_kg_ha").isNotNull())
    in_year = F.col("year") == year
    out = (rows.groupBy("municipality_id", "crop_id")
           .agg(F.max(F.when(in_year, _d("yield_kg_ha"))).alias("yield_y"),
                F.avg(F.when(~in_year, _d("yield_kg_ha"))).alias("baseline"),
                F.count(F.when(~in_year, F.lit(1))).alias("other_years"))
           .where(F.col("yield_y").isNotNull() & (F.col("other_years") >= 1)))
    return (out.withColumn("loss_pct", F.when(F.col("baseline") != 0,
                                              F.lit(100.0) * (F.lit(1.0) - F.col("yield_y") / F.col("baseline"))))
            .select("municipality_id", "crop_id", "yield_y", "baseline", "loss_pct", "other_years"))


def _pearson(x: str, y: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
            F.covar_samp(x, y).alias("_cxy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")]


def rain_yield_correlation(rain_yield: DataFrame) -> DataFrame:
    pairs = (rain_yield.where(F.col("season_rain_mm").isNotNull() & F.col("yield_kg_ha").isNotNull())
             .select("municipality_id", _d("season_rain_mm").alias("x"), _d("yield_kg_ha").alias("y")))
    stats = pairs.groupBy("municipality_id").agg(*_pearson("x", "y"))
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("municipality_id", F.col("n").alias("n_pairs"),
                        F.when(ok, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("r"))


def rain_yield_regression(fact_production: DataFrame, fact_season: DataFrame) -> DataFrame:
    pairs = (fact_production.where(F.col("yield_kg_ha").isNotNull())
             .join(fact_season.where(F.col("season_rain_mm").isNotNull())
                   .select("municipality_id", F.col("season").alias("year"), "season_rain_mm"),
                   ["municipality_id", "year"])
             .select("crop_id", _d("season_rain_mm").alias("x"), _d("yield_kg_ha").alias("y")))
    stats = pairs.groupBy("crop_id").agg(*_pearson("x", "y"))
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    return stats.select(
        "crop_id", "n",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0),
               F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy"))).alias("r2"))


def price_year_over_year(fact_price: DataFrame) -> DataFrame:
    cur = fact_price.where(F.col("price_per_bag").isNotNull()).select(
        "crop_id", "year", "month", _d("price_per_bag").alias("price_per_bag"))
    prev = fact_price.select("crop_id", (F.col("year") + 1).alias("year"), "month",
                             _d("price_per_bag").alias("prev_price"))
    return (cur.join(prev, ["crop_id", "year", "month"], "left")
            .withColumn("change", F.when(F.col("prev_price") != 0,
                                         F.col("price_per_bag") / F.col("prev_price") - F.lit(1.0))))


def revenue_rank_by_year(revenue: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per (year, crop); the row-number filter is planned as a per-group limit
    applied before the shuffle."""
    w = Window.partitionBy("year", "crop_id").orderBy(F.col("revenue_per_ha").desc(), F.col("municipality_id"))
    return (revenue.select("year", "crop_id", "municipality_id", "revenue_per_ha")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("year", "crop_id", "rank", "municipality_id", "revenue_per_ha"))


def rolling_rain_30d(raw_weather: DataFrame) -> DataFrame:
    """Rain over the 30 days ending at each date; a repeated date counts twice."""
    days = (raw_weather.groupBy("municipality_id", "date")
            .agg(F.sum("rain_mm").alias("rain"))
            .withColumn("_day", F.unix_date("date")))
    w = Window.partitionBy("municipality_id").orderBy("_day").rangeBetween(-29, 0)
    return days.select("municipality_id", "date",
                       F.sum("rain").over(w).cast("decimal(28,6)").alias("rain_30d"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days_30d"))


def dry_spells(raw_weather: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    """Longest run of consecutive dry dates per municipality and growing season."""
    days = (raw_weather.withColumn("season", growing_season(F.col("date")))
            .where(F.col("season").isNotNull())
            .groupBy("municipality_id", "season", "date")
            .agg(F.count(F.lit(1)).alias("_rows"), F.count("rain_mm").alias("_known"),
                 F.sum("rain_mm").alias("_rain")))
    dry = days.where((F.col("_rows") == F.col("_known")) & (F.col("_rain") < F.lit(threshold_mm)))
    w = Window.partitionBy("municipality_id", "season").orderBy("date")
    runs = (dry.withColumn("_run", F.unix_date("date") - F.row_number().over(w))
            .groupBy("municipality_id", "season", "_run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start")))
    best = (runs.groupBy("municipality_id", "season")
            .agg(F.max(F.struct("length", (-F.unix_date("start")).alias("_neg"), "start")).alias("_b")))
    seasons = days.select("municipality_id", "season").distinct()
    return (seasons.join(best, ["municipality_id", "season"], "left")
            .select("municipality_id", "season",
                    F.coalesce(F.col("_b.length"), F.lit(0)).cast("int").alias("longest_dry_days"),
                    F.col("_b.start").alias("spell_start")))


def season_water_deficit(raw_weather: DataFrame, capacity_mm: int = 100) -> DataFrame:
    """Water that crops lacked in each growing season, from a daily balance of the soil.

    A season starts with full soil. Rain fills it up to ``capacity_mm`` after the day's evapotranspiration
    has been taken from it; what the soil cannot give is the day's deficit. Missing dates are
    skipped, and nulls count as zero. A season has at most 183 dates, so each is one short array.
    """
    amount, available_type = "decimal(28,6)", "decimal(29,6)"
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(amount).alias(column)
    days = (raw_weather.withColumn("season", growing_season(F.col("date")))
            .where(F.col("season").isNotNull() & F.col("municipality_id").isNotNull())
            .groupBy("municipality_id", "season", "date").agg(total("rain_mm"), total("et0_mm")))
    balance = lambda soil, deficit, dry: F.struct(soil.cast(amount).alias("soil"), deficit.cast(amount).alias("deficit"),
                                                  dry.cast("int").alias("days"))

    def next_day(state, day):
        available = state["soil"] + day["rain_mm"]
        used = F.least(available, day["et0_mm"].cast(available_type))
        missing = day["et0_mm"] - used
        return balance(F.least(F.lit(capacity_mm).cast(available_type), (available - used).cast(available_type)),
                       state["deficit"] + missing, state["days"] + F.when(missing > 0, 1).otherwise(0))

    in_order = F.array_sort(F.collect_list(F.struct("date", "rain_mm", "et0_mm")))
    return (days.groupBy("municipality_id", "season").agg(in_order.alias("days"))
            .withColumn("end", F.aggregate("days", balance(F.lit(capacity_mm), F.lit(0), F.lit(0)), next_day))
            .select("municipality_id", "season", F.col("end.deficit").alias("deficit_mm"),
                    F.col("end.days").alias("deficit_days")))


def yield_percentiles_approx(fact_production: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles (Greenwald-Khanna sketches merged
    across partitions; rank error at most n / accuracy)."""
    q = F.percentile_approx(_d("yield_kg_ha"), [0.1, 0.5, 0.9], accuracy)
    return (fact_production.where(F.col("yield_kg_ha").isNotNull())
            .groupBy("crop_id", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("crop_id", "year", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def state_yield(fact_production: DataFrame) -> DataFrame:
    rows = fact_production.where(F.col("harvested_ha").isNotNull() & F.col("produced_t").isNotNull())
    agg = (rows.groupBy("crop_id", "year")
           .agg(F.count(F.lit(1)).alias("municipalities"),
                F.sum("harvested_ha").cast("decimal(28,6)").alias("area_ha"),
                F.sum("produced_t").cast("decimal(28,6)").alias("produced_t")))
    return agg.withColumn("yield_kg_ha", exact_ratio(F.col("produced_t") * F.lit(1000), F.col("area_ha"), 6, 2))


def crop_area_share(fact_production: DataFrame) -> DataFrame:
    rows = (fact_production.where(F.col("harvested_ha").isNotNull())
            .select("municipality_id", "year", "crop_id", _d("harvested_ha").alias("harvested_ha"),
                    F.col("harvested_ha").alias("_h")))
    total = F.sum("_h").over(Window.partitionBy("municipality_id", "year"))
    return (rows.withColumn("_t", total)
            .withColumn("share", F.when(F.col("_t") != 0, (F.col("_h") / F.col("_t")).cast("double")))
            .select("municipality_id", "year", "crop_id", "harvested_ha", "share"))


def price_volatility(fact_price: DataFrame) -> DataFrame:
    rows = fact_price.where(F.col("price_per_bag").isNotNull()).select(
        "crop_id", "year", _d("price_per_bag").alias("p"))
    return (rows.groupBy("crop_id", "year")
            .agg(F.count(F.lit(1)).alias("months"), F.avg("p").alias("mean_price"),
                 F.stddev_samp("p").alias("_sd"))
            .withColumn("cv", F.when((F.col("months") >= 2) & (F.col("mean_price") != 0),
                                     F.col("_sd") / F.col("mean_price")))
            .drop("_sd"))
