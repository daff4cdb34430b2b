"""Fetching feed bodies: one request per year and batch, site or series, run as a Spark job.

A request table is spread over tasks; each task builds its transport once and performs
its requests in order, recording the HTTP status, the body (null on an error status or a
failed call) and the fetch time. Transports are pluggable; :class:`HttpTransport` calls
the public feeds with a timeout. :func:`fetch_saved` answers the same requests from a table of
saved responses instead, to load a feed again without calling it.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMEOUT_SECONDS = 90
FETCHED_SCHEMA = ("request_id string, url string, fetched_at timestamp, http_status int, body string")


class HttpTransport:
    """GET with a timeout; an HTTP error keeps its status and drops the body."""

    def __init__(self, timeout: float = TIMEOUT_SECONDS):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


def _run(transport_factory: Callable[[], object]):
    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for rid, url in zip(pdf["request_id"], pdf["url"]):
                status, body = transport.get(url)
                rows.append((rid, url, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status),
                             body if status == 200 else None))
            yield pd.DataFrame(rows, columns=["request_id", "url", "fetched_at", "http_status", "body"])
    return fetch_all


def fetch(requests: DataFrame, transport_factory: Callable[[], object], tasks: int | None = None) -> DataFrame:
    """Perform every request of ``requests`` (request_id, url): one row per attempt."""
    from agrolens.session import ship_package

    ship_package(requests.sparkSession)
    n = tasks or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (requests.select("request_id", "url").repartition(n, "request_id")
            .mapInPandas(_run(transport_factory), FETCHED_SCHEMA))


def fetch_saved(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer every request (request_id, url) from the latest of the saved ``responses`` (url, body,
    fetched_at) of its address, in the form of :func:`fetch`. A request without one gets status 404."""
    latest = responses.groupBy("url").agg(F.max_by(F.struct("body"), "fetched_at").alias("saved"))
    found = F.col("saved").isNotNull()
    return (requests.select("request_id", "url").join(latest, "url", "left")
            .select("request_id", "url", F.current_timestamp().alias("fetched_at"),
                    F.when(found, 200).otherwise(404).alias("http_status"), F.col("saved.body").alias("body")))


def production_requests(slices: DataFrame, base: str, crops: list[int], variables: list[int]) -> DataFrame:
    """One request per (requested_year, batch_id)."""
    url = F.format_string(f"{base}/values/t/5457/n6/batch-%d/v/{','.join(map(str, variables))}/p/%d/c782/"
                          f"{','.join(map(str, crops))}", F.col("batch_id"), F.col("requested_year"))
    return slices.select(F.concat_ws("/", "requested_year", "batch_id").alias("request_id"),
                         "requested_year", "batch_id", url.alias("url"))


def weather_requests(sites: DataFrame, base: str, start: str, end: str) -> DataFrame:
    """One request per weather site for the daily rain and evapotranspiration series."""
    url = F.format_string(f"{base}/v1/archive?latitude=%.4f&longitude=%.4f&start_date={start}&end_date={end}"
                          "&daily=precipitation_sum,et0_fao_evapotranspiration&timezone=%s",
                          F.col("latitude"), F.col("longitude"), F.col("timezone"))
    return sites.select(F.col("municipality_id").cast("string").alias("request_id"),
                        F.col("municipality_id").cast("int").alias("municipality_id"), url.alias("url"))


def price_requests(series: DataFrame, base: str) -> DataFrame:
    url = F.format_string(f"{base}/api/odata4/ValoresSerie(SERCODIGO='%s')", F.col("series_id"))
    return series.select(F.col("series_id").alias("request_id"), "series_id", url.alias("url"))
