"""The warehouse on shared storage: files published by an append-only manifest.

Layout below the warehouse location::

    tables/<table>/<run-id>/      Parquet files that one commit wrote
    report/attempts/<run-id>/     report rows of the attempts applied by one commit
    _manifest/v<00000001>/        one JSON row per commit: the folders that make up each table

Raw tables only grow: a commit adds the rows of its loads, and the table of loads tells which
of them are current. Dimensions and facts are kept in parts by year or code. A commit rewrites the parts
that hold a changed row; files of all others stay as they are.

Every commit writes to fresh folders and then adds the next manifest version. Readers only follow
the latest manifest, so a job stopped half-way leaves unreferenced folders but never a partial
table; a restart applies the attempts that no committed report names. Nothing is ever overwritten
in place, which also keeps a job from overwriting the files it is reading.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from agrolens.functions.plan import cut_lineage
from agrolens.operators import mart
from agrolens.operators.timeline import load_order
from agrolens.plans.refresh import FEEDS, REPORT_COLUMNS, MartState, advance
from agrolens.sources import price_feed
from agrolens.sources.tables import Inputs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("report", T.ArrayType(T.StringType())),
])

BODIES = {"production": "production_bodies", "weather": "weather_bodies", "prices": "price_bodies"}


class StopRequested(RuntimeError):
    """Raised by the refresh loop when asked to stop after a number of commits."""


@dataclass(frozen=True)
class Staged:
    """What applied attempts wrote and no manifest names yet: the folders of each table, and report parts."""

    tables: dict[str, list[str]]
    report: list[str]


#: Key of each table that is upserted, and the column that decides the part of a row.
KEYS = {"dim_municipality": (["municipality_id"], "municipality_id"), "dim_crop": (["crop_id"], "crop_id"),
        "fact_production": (mart.PRODUCTION_KEY, "year"), "fact_season_weather": (mart.SEASON_KEY, "municipality_id"),
        "fact_monthly_price": (mart.PRICE_KEY, "year")}
PARTS = 16
_PART = re.compile(r"/part=(\d+)$")


class Warehouse:
    """Raw tables, dimensions and facts at ``location``, refreshed from fetch logs."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    # -- reading -------------------------------------------------------------------
    def manifest(self) -> dict | None:
        """The latest committed manifest, or None for an empty warehouse."""
        try:
            df = (self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                  .json(f"{self.location}/_manifest"))
            rows = df.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException:
            return None
        return rows[0].asDict(recursive=True) if rows else None

    def _folders(self) -> dict[str, list[str]]:
        return dict((self.manifest() or {}).get("tables") or {})

    def state(self) -> MartState:
        return MartState(self.spark, self._folders())

    def table(self, name: str) -> DataFrame:
        return self.state().table(name)

    def report(self) -> DataFrame:
        """Report rows of every committed attempt."""
        m = self.manifest()
        schema = "feed string, body_id bigint, slice string, outcome string, rows_loaded bigint"
        if m is None or not m["report"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*m["report"]).select(*REPORT_COLUMNS)

    # -- writing -------------------------------------------------------------------
    def _write(self, df: DataFrame, kind: str, name: str) -> str:
        path = f"{self.location}/{kind}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def stage(self, df: DataFrame, name: str) -> str:
        """Write a new version of a table without publishing it; returns its folder."""
        return self._write(df, "tables", name)

    def _stage_upsert(self, name: str, rows: DataFrame, folders: list[str]) -> list[str]:
        """Put ``rows`` in the place of those with the same key and write the parts that change.
        Returns the folders of the whole table."""
        key, part_column = KEYS[name]
        stored = self.spark.read.parquet(*folders) if folders else None
        # Most loads repeat what is known; only rows that differ are written.
        changed = cut_lineage(rows if stored is None else rows.subtract(stored.select(*rows.columns)))
        part = F.pmod(F.xxhash64(part_column), F.lit(PARTS)).cast("int")
        parts = {row[0] for row in changed.select(part).distinct().collect()}
        if not parts and folders:
            return folders
        of_part = {folder: int(_PART.search(folder)[1]) for folder in folders}
        rewritten = [folder for folder, number in of_part.items() if number in parts]
        if rewritten:
            kept = self.spark.read.parquet(*rewritten).join(changed, key, "left_anti")
            changed = changed.unionByName(kept)
        path = f"{self.location}/tables/{name}/{uuid.uuid4().hex}"
        if not parts:  # an empty table still has columns
            changed.write.parquet(f"{path}/part=0")
            return [f"{path}/part=0"]
        changed.withColumn("part", part).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
        return [folder for folder in folders if folder not in rewritten] + [f"{path}/part={n}" for n in sorted(parts)]

    def _add_version(self, tables: dict[str, list[str]], report: list[str]) -> int:
        """Add the next manifest version: the current one with these entries on top."""
        previous = self.manifest() or {"version": 0, "tables": {}}
        version = previous["version"] + 1
        row = {"version": version, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
               "tables": (previous["tables"] or {}) | tables, "report": report}
        (self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.location}/_manifest/v{version:08d}"))
        return version

    def _report_parts(self) -> list[str]:
        m = self.manifest()
        return list(m["report"] or []) if m else []

    def publish(self, staged: dict[str, str]) -> int:
        """Publish already written table folders in one manifest step."""
        return self._add_version({name: [folder] for name, folder in staged.items()}, self._report_parts())

    # -- refreshing ----------------------------------------------------------------
    def pending(self, bodies: DataFrame, feed: str) -> DataFrame:
        """Attempts of ``feed`` that no commit has applied, whenever they were fetched."""
        if self.manifest() is None:
            return bodies
        known = self.report().where(F.col("feed") == feed).select("body_id")
        # Look at the ids first, so that the scan of the bodies skips files of earlier attempts.
        first = bodies.select("body_id", "fetched_at").join(known, "body_id", "left_anti").agg(F.min("fetched_at")).first()[0]
        if first is None:
            return bodies.where(F.lit(False))
        return bodies.where(F.col("fetched_at") >= F.lit(first)).join(known, "body_id", "left_anti")

    def _stage_attempts(self, feed: str, bodies: DataFrame, tables: dict[str, list[str]], series: DataFrame | None,
                        first_year: int, load_time: dt.datetime | None) -> Staged | None:
        """Apply a batch of attempts to the ``tables`` and write what changes; None when it is empty."""
        if bodies.isEmpty():
            return None
        load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        changes = advance(feed, MartState(self.spark, tables), bodies, load_time, series, first_year)
        grown = {name: [*tables.get(name, []), self.stage(rows, name)] for name, rows in changes.appended.items()}
        upserted = {name: self._stage_upsert(name, rows, tables.get(name, []))
                    for name, rows in changes.upserted.items()}
        return Staged(grown | upserted, [self._write(changes.report, "report", "attempts")])

    def apply(self, feed: str, bodies: DataFrame, series: DataFrame | None = None,
              first_year: int = price_feed.DEFAULT_FIRST_YEAR,
              load_time: dt.datetime | None = None) -> int | None:
        """Apply a batch of attempts of one feed and publish it; None when it is empty."""
        staged = self._stage_attempts(feed, bodies, self._folders(), series, first_year, load_time)
        return staged and self._add_version(staged.tables, self._report_parts() + staged.report)

    def refresh(self, inputs: Inputs, first_year: int = price_feed.DEFAULT_FIRST_YEAR,
                attempts_per_commit: int | None = None, stop_after_commits: int | None = None,
                clock: Callable[[], dt.datetime] | None = None,
                reference: dict[str, DataFrame] | None = None) -> DataFrame:
        """Replay every fetch attempt not yet committed: production, then weather, then
        prices, each in (fetched_at, body_id) order. Attempts that are older than committed ones take
        their place in the history. Returns the report of every committed attempt.

        All three feeds are published in one step after the last check has passed, together
        with the ``reference`` tables that the views need. With ``attempts_per_commit``, batches are
        published by themselves, so that a long run can be resumed. A batch has so many attempts, or
        as many as are committed already: a stop costs at most half of the work, and the number
        of commits grows with the logarithm of the log.
        ``stop_after_commits`` stops such a run (raising :class:`StopRequested`).
        """
        if attempts_per_commit is not None:
            self._refresh_in_batches(inputs, first_year, attempts_per_commit, stop_after_commits, clock)
            return self.report()
        tables, report = self._folders(), []
        for feed in FEEDS:
            part = self._stage_attempts(feed, self.pending(getattr(inputs, BODIES[feed]), feed), tables,
                                        inputs.price_series if feed == "prices" else None, first_year,
                                        clock() if clock else None)
            if part:
                tables, report = tables | part.tables, report + part.report
        if report:
            lookups = {name: [self.stage(table, name)] for name, table in (reference or {}).items()}
            self._add_version(tables | lookups, self._report_parts() + report)
        return self.report()

    def _refresh_in_batches(self, inputs: Inputs, first_year: int, attempts_per_commit: int,
                            stop_after_commits: int | None, clock: Callable[[], dt.datetime] | None) -> None:
        commits = 0
        for feed in FEEDS:
            bodies = getattr(inputs, BODIES[feed])
            series = inputs.price_series if feed == "prices" else None
            while True:
                size = max(attempts_per_commit, self.report().count())
                batch = self.pending(bodies, feed)
                last = (batch.select("fetched_at", "body_id").orderBy("fetched_at", "body_id")
                        .limit(size).agg(F.max(load_order()).alias("order")).first()["order"])
                if last is None:
                    break
                upto = F.struct(F.lit(last["fetched_at"]).cast("timestamp").alias("fetched_at"),
                                F.lit(last["body_id"]).cast("bigint").alias("body_id"))
                version = self.apply(feed, batch.where(load_order() <= upto), series, first_year,
                                     clock() if clock else None)
                commits += 1
                if stop_after_commits is not None and commits >= stop_after_commits:
                    raise StopRequested(f"stopped after {commits} commits (version {version})")
