"""Published views, dashboard reports and indicators.

The views are registered under their names so that SQL users and BI tools can read them.
Every job answers from the mart published at ``location``, without the fetch logs; when no
location is given it works the mart out from the logs below ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolens.operators import analytics, earnings, forecast, indicators, neighbours, quality
from agrolens.plans.model import Mart, PublishedMart
from agrolens.sources.tables import read_table

VIEW_NAMES = ("production_view", "season_weather_view", "monthly_price_view", "rain_vs_yield",
              "revenue_per_hectare", "price_seasonality")


class Dashboards:
    """Views and reports over one :class:`~agrolens.plans.model.Mart`."""

    def __init__(self, mart: Mart | PublishedMart):
        self.mart = mart

    def production_view(self) -> DataFrame:
        m = self.mart
        return indicators.production_view(m.fact_production, m.dim_municipality, m.dim_crop)

    def season_weather_view(self) -> DataFrame:
        return indicators.season_weather_view(self.mart.fact_season_weather, self.mart.dim_municipality)

    def monthly_price_view(self) -> DataFrame:
        return indicators.monthly_price_view(self.mart.fact_monthly_price, self.mart.dim_crop)

    def rain_vs_yield(self) -> DataFrame:
        return indicators.rain_vs_yield(self.season_weather_view(), self.mart.fact_production)

    def revenue_per_hectare(self) -> DataFrame:
        return indicators.revenue_per_hectare(self.production_view(), self.mart.fact_monthly_price,
                                              self.mart.crop_codes)

    def price_seasonality(self) -> DataFrame:
        return indicators.price_seasonality(self.monthly_price_view())

    def register_views(self) -> None:
        """Register the published views, and the catalog index if it is published, as temporary
        views of the session."""
        for name in VIEW_NAMES:
            getattr(self, name)().createOrReplaceTempView(name)
        if isinstance(self.mart, PublishedMart) and "catalog_index" in self.mart.state.folders:
            self.mart.catalog_index.createOrReplaceTempView("catalog_index")


def open_mart(spark: SparkSession, root: str, location: str | None = None) -> Mart | PublishedMart:
    """The mart published at ``location``, or without one the mart that the logs below ``root`` give."""
    return PublishedMart(spark, location) if location else Mart(spark, root)


def _dash(spark: SparkSession, root: str, location: str | None) -> Dashboards:
    return Dashboards(open_mart(spark, root, location))


def _view(spark: SparkSession, root: str, name: str, location: str | None) -> DataFrame:
    df = getattr(_dash(spark, root, location), name)()
    df.createOrReplaceTempView(name)
    return df


def production_view(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "production_view", location)


def season_weather_view(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "season_weather_view", location)


def monthly_price_view(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "monthly_price_view", location)


def rain_vs_yield(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "rain_vs_yield", location)


def revenue_per_hectare(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "revenue_per_hectare", location)


def price_seasonality(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return _view(spark, root, "price_seasonality", location)


def latest_year_production(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return indicators.latest_year(_dash(spark, root, location).production_view())


def production_trend(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return indicators.production_trend(_dash(spark, root, location).production_view())


def yield_trend(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return indicators.yield_trend(_dash(spark, root, location).production_view())


def revenue_trend(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return indicators.revenue_trend(_dash(spark, root, location).revenue_per_hectare())


def top_producers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    d = _dash(spark, root, location)
    return indicators.top_producers(indicators.latest_year(d.production_view()), d.mart.dim_crop)


def season_rain_anomaly(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    m = open_mart(spark, root, location)
    return analytics.season_rain_anomaly(m.fact_season_weather, quality.weather_gaps(m.raw_weather))


def yield_anomaly(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.yield_anomaly(open_mart(spark, root, location).fact_production)


def drought_yield_loss(spark: SparkSession, root: str, year: int = 2022, location: str | None = None) -> DataFrame:
    return analytics.drought_yield_loss(open_mart(spark, root, location).fact_production, year)


def rain_yield_correlation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.rain_yield_correlation(_dash(spark, root, location).rain_vs_yield())


def price_year_over_year(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.price_year_over_year(open_mart(spark, root, location).fact_monthly_price)


def revenue_rank_by_year(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.revenue_rank_by_year(_dash(spark, root, location).revenue_per_hectare())


def rolling_rain_30d(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.rolling_rain_30d(open_mart(spark, root, location).raw_weather)


def dry_spells(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.dry_spells(open_mart(spark, root, location).raw_weather)


def yield_percentiles_approx(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.yield_percentiles_approx(open_mart(spark, root, location).fact_production)


def state_yield(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.state_yield(open_mart(spark, root, location).fact_production)


def crop_area_share(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.crop_area_share(open_mart(spark, root, location).fact_production)


def price_volatility(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.price_volatility(open_mart(spark, root, location).fact_monthly_price)


def rain_yield_regression(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    m = open_mart(spark, root, location)
    return analytics.rain_yield_regression(m.fact_production, m.fact_season_weather)


def yield_forecast(spark: SparkSession, root: str, year: int = 2022, location: str | None = None) -> DataFrame:
    m = open_mart(spark, root, location)
    return forecast.yield_forecast(m.fact_production, m.fact_season_weather, year)


def price_forecast(spark: SparkSession, root: str, horizon: int = 6, location: str | None = None) -> DataFrame:
    return forecast.price_forecast(open_mart(spark, root, location).fact_monthly_price, horizon)


def rain_anomaly_alerts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return forecast.rain_anomaly_alerts(season_rain_anomaly(spark, root, location))


def price_outlier_alerts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return forecast.price_outlier_alerts(open_mart(spark, root, location).fact_monthly_price)


def season_water_deficit(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return analytics.season_water_deficit(open_mart(spark, root, location).raw_weather)


def neighbour_rain_check(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Each site's season rain against its five nearest sites."""
    return neighbours.neighbour_rain_check(read_table(spark, root, "weather_sites"),
                                           open_mart(spark, root, location).fact_season_weather)


def revenue_change_drivers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return earnings.revenue_change_drivers(_dash(spark, root, location).revenue_per_hectare())


def revenue_seasonality(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    d = _dash(spark, root, location)
    return earnings.revenue_seasonality(d.revenue_per_hectare(), d.price_seasonality(), d.mart.crop_codes)


def crop_earnings_record(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return earnings.crop_earnings_record(_dash(spark, root, location).revenue_per_hectare())
