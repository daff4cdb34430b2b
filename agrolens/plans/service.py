"""Jobs of the public query service: typed lookups, quotas and request-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.operators import logged_calls, lookups, quota, request_log
from agrolens.plans.dashboards import Dashboards, open_mart
from agrolens.plans.model import Mart
from agrolens.sources.tables import read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_requests")


# typed lookups over the mart published at ``location``, else over the logs; empty text matches every name
def lookup_production(spark: SparkSession, root: str, municipality: str = "", crop: str = "",
                      year: int | None = None, location: str | None = None) -> DataFrame:
    return lookups.lookup_production(Dashboards(open_mart(spark, root, location)).production_view(), municipality, crop, year)


def lookup_season_rain(spark: SparkSession, root: str, municipality: str = "", season: int = 2022, location: str | None = None) -> DataFrame:
    return lookups.lookup_season_rain(Dashboards(open_mart(spark, root, location)).season_weather_view(), municipality, season)


def lookup_prices(spark: SparkSession, root: str, crop: str = "", first_year: int = 2012,
                  last_year: int = 2024, location: str | None = None) -> DataFrame:
    return lookups.lookup_prices(Dashboards(open_mart(spark, root, location)).monthly_price_view(), crop, first_year, last_year)


def lookup_revenue(spark: SparkSession, root: str, municipality: str = "", crop: str = "",
                   year: int = 2022, location: str | None = None) -> DataFrame:
    return lookups.lookup_revenue(Dashboards(open_mart(spark, root, location)).revenue_per_hectare(), municipality, crop, year)


# quotas
def sliding_quota(spark: SparkSession, root: str, window_seconds: float = 60.0, limit: int = 30) -> DataFrame:
    return quota.sliding_quota(_requests(spark, root), window_seconds, limit)


def tiered_quota(spark: SparkSession, root: str, per_service: bool = False) -> DataFrame:
    return quota.tiered_quota(_requests(spark, root), per_service)


# request-log reports
def rejected_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    req = _requests(spark, root)
    return request_log.rejected_clients_daily(quota.tiered_quota(req), req)


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return request_log.late_arrivals_report(_requests(spark, root))


def tool_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return request_log.tool_usage_daily(_requests(spark, root))


def distinct_clients_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return request_log.distinct_clients_daily_approx(_requests(spark, root))


def top_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    return request_log.top_clients_daily(_requests(spark, root))


def heavy_hitter_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return request_log.heavy_hitter_clients(_requests(spark, root))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    return request_log.client_sessions(_requests(spark, root))


def _answered_calls(spark: SparkSession, root: str, location: str | None) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """The admitted lookup calls, how many rows each returns, and the views that answer them."""
    req = _requests(spark, root)
    admitted = quota.tiered_quota(req).where(F.col("decision") == "admitted").select("event_id")
    calls = (quota.distinct_events(req).where(F.col("tool").isin(*logged_calls.TOOLS))
             .join(admitted, "event_id", "left_semi").select("event_id", "tool", "arguments"))
    d = Dashboards(open_mart(spark, root, location) if location else Mart(spark, root, materialize=True))
    # The parsed calls feed six branches of the plan; stage them once.
    parsed = cut_lineage(logged_calls.parse_calls(calls))
    views = [d.production_view(), d.season_weather_view(), d.monthly_price_view(), d.revenue_per_hectare()]
    return parsed, logged_calls.count_results(parsed, *views), views


def replay_logged_calls(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Answer every admitted lookup call of the request log: event_id, tool, status, result_rows."""
    return _answered_calls(spark, root, location)[1]


def unanswered_lookups(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Why logged lookup calls found nothing: an unknown municipality, an unknown crop or no data."""
    calls, results, views = _answered_calls(spark, root, location)
    return logged_calls.explain_unanswered(calls, results, *views)
