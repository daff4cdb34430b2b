"""Forecasts and alerts over the facts.

All models are fitted with grouped aggregations (sums of centred products), so training
is one or two shuffles whatever the number of municipalities, and prediction is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-6


def _training_pairs(fact_production: DataFrame, fact_season: DataFrame) -> DataFrame:
    rain = fact_season.select("municipality_id", F.col("season").alias("year"),
                              F.col("season_rain_mm").cast("double").alias("rain"))
    return (fact_production.where(F.col("yield_kg_ha").isNotNull())
            .select("municipality_id", "crop_id", "year", F.col("yield_kg_ha").cast("double").alias("y"))
            .join(rain, ["municipality_id", "year"], "left"))


def _fit(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-pair means, per-crop means and per-crop slopes on rain and year (within pairs)."""
    pair = (train.groupBy("municipality_id", "crop_id")
            .agg(F.avg("y").alias("my"), F.avg("rain").alias("mr"), F.avg("year").alias("mt")))
    crop = train.groupBy("crop_id").agg(F.avg("y").alias("crop_mean"))
    c = (train.join(pair, ["municipality_id", "crop_id"])
         .select("crop_id", (F.col("y") - F.col("my")).alias("dy"),
                 F.coalesce(F.col("rain") - F.col("mr"), F.lit(0.0)).alias("dr"),
                 (F.col("year") - F.col("mt")).alias("dt")))
    s = (c.groupBy("crop_id")
         .agg(F.sum(F.col("dr") * F.col("dr")).alias("srr"), F.sum(F.col("dt") * F.col("dt")).alias("stt"),
              F.sum(F.col("dr") * F.col("dt")).alias("srt"), F.sum(F.col("dr") * F.col("dy")).alias("sry"),
              F.sum(F.col("dt") * F.col("dy")).alias("sty")))
    srr, stt = F.col("srr") + F.lit(RIDGE), F.col("stt") + F.lit(RIDGE)
    det = srr * stt - F.col("srt") * F.col("srt")
    slopes = s.select("crop_id",
                      F.when(det > 0, (F.col("sry") * stt - F.col("sty") * F.col("srt")) / det).otherwise(0.0).alias("b_rain"),
                      F.when(det > 0, (F.col("sty") * srr - F.col("sry") * F.col("srt")) / det).otherwise(0.0).alias("b_year"))
    return pair, crop, slopes


def _predict(rows: DataFrame, pair: DataFrame, crop: DataFrame, slopes: DataFrame) -> DataFrame:
    joined = (rows.join(pair, ["municipality_id", "crop_id"], "left").join(crop, "crop_id", "left")
              .join(slopes, "crop_id", "left"))
    model = (F.col("my") + F.coalesce(F.col("b_rain") * (F.col("rain") - F.col("mr")), F.lit(0.0))
             + F.coalesce(F.col("b_year"), F.lit(0.0)) * (F.col("year") - F.col("mt")))
    baseline = F.coalesce(F.col("my"), F.col("crop_mean"))
    return joined.withColumn("model", F.coalesce(model, baseline)).withColumn("baseline", baseline)


def yield_forecast(fact_production: DataFrame, fact_season: DataFrame, year: int = 2022,
                   validation_years: int = 2) -> DataFrame:
    """Predict yields of ``year`` and later from earlier years and the season's rain.

    Model: the municipality-and-crop mean plus per-crop slopes on the season's rain and
    on the year, both fitted within municipality-and-crop groups. Per crop, the model is
    kept only if it beats the group mean on the last ``validation_years`` before
    ``year``; otherwise the group mean (or the crop mean) is predicted. A crop without
    earlier yields gets the mean of all earlier yields, or 0 if there are none.
    """
    pairs = _training_pairs(fact_production, fact_season)
    cut = year - validation_years
    p, c, s = _fit(pairs.where(F.col("year") < cut))
    checked = _predict(pairs.where((F.col("year") >= cut) & (F.col("year") < year)), p, c, s)
    choice = (checked.where(F.col("baseline").isNotNull()).groupBy("crop_id")
              .agg(F.avg(F.abs(F.col("model") - F.col("y"))).alias("_m"),
                   F.avg(F.abs(F.col("baseline") - F.col("y"))).alias("_b"))
              .select("crop_id", (F.col("_m") < F.col("_b")).alias("use_model")))
    p, c, s = _fit(pairs.where(F.col("year") < year))
    out = _predict(pairs.where(F.col("year") >= year), p, c, s).join(choice, "crop_id", "left")
    prediction = F.when(F.coalesce(F.col("use_model"), F.lit(False)), F.col("model")).otherwise(F.col("baseline"))
    overall = F.lit(pairs.where(F.col("year") < year).agg(F.avg("y")).first()[0] or 0.0)
    return out.select("municipality_id", "crop_id", "year",
                      F.nanvl(F.coalesce(prediction, overall), overall).alias("prediction"))


def price_forecast(fact_price: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly prices for the ``horizon`` months after each crop's last priced month.

    Seasonal naive with drift: the last price, scaled by the calendar-month seasonal
    index (mean of that month over the mean of all months), plus the average change per
    month over the last twelve months.
    """
    prices = (fact_price.where(F.col("price_per_bag").isNotNull())
              .select("crop_id", "year", "month", F.col("price_per_bag").cast("double").alias("p"),
                      (F.col("year") * 12 + F.col("month") - 1).alias("idx")))
    overall = prices.groupBy("crop_id").agg(F.avg("p").alias("_all"))
    seasonal = (prices.groupBy("crop_id", "month").agg(F.avg("p").alias("_m"))
                .join(overall, "crop_id").select("crop_id", "month", (F.col("_m") / F.col("_all")).alias("season_index")))
    last = prices.groupBy("crop_id").agg(F.max_by(F.struct("idx", "p", "month"), "idx").alias("_l"))
    year_ago = (prices.join(last, "crop_id").where(F.col("idx") == F.col("_l.idx") - 12)
                .select("crop_id", F.col("p").alias("_p12")))
    base = (last.join(year_ago, "crop_id", "left")
            .select("crop_id", F.col("_l.idx").alias("last_idx"), F.col("_l.p").alias("last_p"),
                    F.col("_l.month").alias("last_month"),
                    F.coalesce((F.col("_l.p") - F.col("_p12")) / F.lit(12.0), F.lit(0.0)).alias("drift")))
    steps = base.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last_idx") + F.col("horizon")
    steps = steps.withColumn("year", (target / 12).cast("int")).withColumn("month", (target % 12 + 1).cast("int"))
    si_t = seasonal.select("crop_id", "month", F.col("season_index").alias("_si_t"))
    si_l = seasonal.select("crop_id", F.col("month").alias("last_month"), F.col("season_index").alias("_si_l"))
    return (steps.join(si_t, ["crop_id", "month"], "left").join(si_l, ["crop_id", "last_month"], "left")
            .select("crop_id", "year", "month", "horizon",
                    (F.col("last_p") * F.coalesce(F.col("_si_t") / F.col("_si_l"), F.lit(1.0))
                     + F.col("drift") * F.col("horizon")).alias("forecast_price_per_bag")))


def rain_anomaly_alerts(anomalies: DataFrame, threshold_z: float = 1.5) -> DataFrame:
    """Alerts for complete seasons whose rain is ``threshold_z`` standard deviations or
    more from the municipality's mean season (at least 3 complete seasons)."""
    stats = anomalies.groupBy("municipality_id").agg(F.stddev_samp("season_rain_mm").alias("_sd"),
                                                     F.count(F.lit(1)).alias("_n"))
    z = F.col("anomaly_mm") / F.col("_sd")
    return (anomalies.join(stats, "municipality_id")
            .where((F.col("_n") >= 3) & (F.col("_sd") > 0))
            .withColumn("z", z).where(F.abs(F.col("z")) >= F.lit(threshold_z))
            .select("municipality_id", "season", "season_rain_mm", "mean_rain_mm", "z",
                    F.when(F.col("z") < 0, F.lit("dry")).otherwise(F.lit("wet")).alias("level")))


def price_outlier_alerts(fact_price: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Alerts for monthly prices far from the usual price of that crop and calendar month:
    more than ``threshold`` robust deviations (1.4826 x median absolute deviation) from the
    month's median over all years."""
    prices = fact_price.where(F.col("price_per_bag").isNotNull()).select(
        "crop_id", "year", "month", F.col("price_per_bag").cast("double").alias("p"))
    med = prices.groupBy("crop_id", "month").agg(F.percentile("p", 0.5).alias("expected"))
    dev = prices.join(med, ["crop_id", "month"]).withColumn("_ad", F.abs(F.col("p") - F.col("expected")))
    mad = dev.groupBy("crop_id", "month").agg(F.percentile("_ad", 0.5).alias("_mad"))
    scale = F.col("_mad") * F.lit(1.4826)
    return (dev.join(mad, ["crop_id", "month"])
            .withColumn("deviation", F.when(scale > 0, (F.col("p") - F.col("expected")) / scale))
            .where(F.abs(F.col("deviation")) > F.lit(threshold))
            .select("crop_id", "year", "month", F.col("p").alias("price_per_bag"), "expected", "deviation",
                    F.when(F.col("deviation") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction")))

