"""The observation history closed month by month, without rebuilding what a month leaves alone.

Two bucketed tables only ever grow, and a log says which of their parts readers see:

- **Versions**, in buckets by record hash. A close adds the month's new versions and the
  known ones that came again.
- **Points**, in buckets by series: each point's latest version with its metrics. A close adds
  the rows that changed. Once these have grown to a share of the table, a close writes all rows
  anew and earlier parts are no longer read.

The newest row of a version or point counts. Only a month's own events are shuffled, never what is stored.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import history as hist
from pricetide.operators.metrics import METRIC_COLUMNS, lag_change_and_mean
from pricetide.operators.normalize import OBSERVATION_COLUMNS, arrival_number, creation_time, history_bounds, normalize
from pricetide.sources.commits import CommitLog
from pricetide.sources.events import POSITION

LAST = ["value", "units", "frequency"]
FIRST = [c for c in OBSERVATION_COLUMNS if c not in (*LAST, "record_hash")]
METRICS = [c for c in METRIC_COLUMNS if c not in hist.POINT]
# A version's place in the order of arrival.
ORDER = ["created_at", "ingest_seq"]
POINT_COLUMNS = [*ORDER, *(c for c in hist.LATEST_COLUMNS if c not in hist.POINT)]
REPORT = "close_month date, events bigint, new_versions bigint, new_points bigint, changed_values bigint, changed_metrics bigint"
BUCKETED_BY = {"versions": ["record_hash"], "points": hist.SERIES}
ROWS_PER_BUCKET = 500_000


def by_month(valid: DataFrame, closed_in: Column | None = None) -> DataFrame:
    """Valid messages as observations with the ``close_month`` in which they are closed.

    That is the UTC month of publication unless ``closed_in`` says otherwise. The order of
    arrival is ``ingest_seq``; there is no ``created_at`` yet. Redelivered messages stay.
    """
    if closed_in is None:
        closed_in = F.trunc(F.to_utc_timestamp("published_at", F.current_timezone()), "month")
    events = normalize(valid, keep=[*POSITION, "published_at"])
    placed = events.select("*", closed_in.alias("close_month"), arrival_number(0).alias("ingest_seq"))
    return placed.select(*(c for c in OBSERVATION_COLUMNS if c != "created_at"), "close_month")


def _newest(rows: DataFrame, *key: str) -> DataFrame:
    """Of the rows with a key, the one of the latest part."""
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*(c for c in rows.columns if c not in (*key, "part"))), "part").alias("newest"))
    return newest.select(*key, "newest.*")


def _merged(versions: DataFrame) -> DataFrame:
    """One row per record hash: identity from the first arrival, value, units and frequency from the last."""
    merged = versions.groupBy("record_hash").agg(F.min_by(F.struct(*FIRST), "ingest_seq").alias("first"), F.max_by(F.struct(*LAST), "ingest_seq").alias("last"))
    return merged.select("record_hash", "first.*", "last.*").select(*OBSERVATION_COLUMNS)


def _with_metrics(latest: DataFrame) -> DataFrame:
    return lag_change_and_mean(latest, {"pct_change_1m": 1, "pct_change_12m": 12}, {"rolling_avg_3m": 3})


class State(NamedTuple):
    step: int
    buckets: int
    base: list[str]
    points: list[str]
    whole_rows: int
    added_rows: int
    reports: dict[str, dict]


@dataclass
class ClosedHistory:
    """The tables and log under ``root``; ``start`` once, then ``close`` each month in order.

    ``fold_share`` is the share of all points that rows added since they were last written
    whole may reach.
    """

    spark: SparkSession
    root: str
    fold_share: float = 0.5

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    # --- what readers see ------------------------------------------------------

    def _state(self) -> State:
        """What the log says: the parts in use, how many rows they have, and the closed months."""
        step, buckets, base, points, whole, added, reports = 0, 0, [], [], 0, 0, {}
        for line in self.log.lines():
            step = line.step
            if line.kind == "buckets":
                buckets = int(line.name)
            elif line.kind == "versions":
                base.append(line.path)
            elif line.kind == "whole_points":
                points, whole, added = [line.path], int(line.name), 0
            elif line.kind == "points":
                points, added = [*points, line.path], added + int(line.name)
            else:
                report = json.loads(line.name)
                reports[report["close_month"]] = report
        return State(step, buckets, base, points, whole, added, reports)

    def _name(self, kind: str) -> str:
        return f"closed_{kind}_{hashlib.sha256(self.root.rstrip('/').encode()).hexdigest()[:32]}"

    def _path(self, kind: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}"

    def _table(self, kind: str, parts: list[str]) -> DataFrame:
        """Some parts of a bucketed table; the session's catalog only points to its folder."""
        name = self._name(kind)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.spark.read.parquet(self._path(kind)).schema)
            keys, buckets = ", ".join(BUCKETED_BY[kind]), self._state().buckets
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (part) CLUSTERED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{self._path(kind)}'")
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name).where(F.col("part").isin(parts))

    def _add(self, kind: str, rows: DataFrame, part: str, buckets: int) -> None:
        """Add a part to a table, still invisible to readers."""
        writer = rows.withColumn("part", F.lit(part)).write.format("parquet").mode("append").partitionBy("part")
        writer.bucketBy(buckets, *BUCKETED_BY[kind]).option("path", self._path(kind)).saveAsTable(self._name(kind))

    def _base(self, parts: list[str]) -> DataFrame:
        return self._table("versions", parts)

    def observations(self) -> DataFrame:
        """The observation table after the last close."""
        return _newest(self._base(self._state().base), "record_hash").select(*OBSERVATION_COLUMNS)

    def points(self) -> DataFrame:
        """Every point's latest version and metrics after the last close."""
        return _newest(self._table("points", self._state().points), *hist.SERIES, "date")

    def report(self) -> DataFrame:
        """One row per closed month with what it changed; months between closes have zeros."""
        rows = self._state().reports.values()
        names = [c.split()[0] for c in REPORT.split(", ")]
        found = self.spark.createDataFrame([tuple(r[n] for n in names) for r in rows], REPORT.replace(" date", " string")).withColumn("close_month", F.to_date("close_month"))
        months = found.agg(F.explode(F.sequence(F.min("close_month"), F.max("close_month"), F.expr("INTERVAL 1 MONTH"))).alias("close_month"))
        return months.join(found, "close_month", "left").na.fill(0)

    # --- writing ------------------------------------------------------------------

    @staticmethod
    def _part(step: int) -> str:
        """A name that nobody has used; names of later steps are greater."""
        return f"{step:08d}-{uuid.uuid4().hex}"

    def start(self, history: DataFrame, expected_rows: int = 0) -> None:
        """Take over a stored history with its latest points and metrics, unless that was done before.

        ``expected_rows`` are those to come; the number of buckets follows from all rows.
        """
        if self.log.lines("buckets"):
            return
        part, buckets = self._part(0), max(8, -(-(history.count() + expected_rows) // ROWS_PER_BUCKET))
        self._add("versions", _merged(history.repartition(buckets, "record_hash")).withColumn("is_new", F.lit(True)), part, buckets)
        latest = history.groupBy(*hist.SERIES, "date").agg(F.max(F.struct(*POINT_COLUMNS)).alias("v")).select(*hist.SERIES, "date", "v.*")
        counted = Observation()
        points = _with_metrics(latest.repartition(buckets, *hist.SERIES)).observe(counted, F.count(F.lit(1)).alias("rows"))
        self._add("points", points, part, buckets)
        self.log.record([(0, "buckets", str(buckets), ""), (0, "versions", "", part), (0, "whole_points", str(counted.get["rows"]), part)])

    def close(self, month: str, events: DataFrame, n_events: int) -> None:
        """Merge one month's ``events`` into the tables; a month that was closed before is left alone.

        ``events`` have the observation columns, with an ``ingest_seq`` above all earlier ones.
        Readers see all of the close or nothing of it.
        """
        state = self._state()
        if month in state.reports:
            return
        step = state.step + 1
        part, counted, noted = self._part(step), Observation(), Observation()
        # Dealt as the stored versions are, which therefore stay where they are.
        merged = _merged(events.repartition(state.buckets, "record_hash"))
        known = self._base(state.base).where("is_new").select("record_hash", F.struct(*FIRST).alias("known"))
        versions = merged.hint("shuffle_hash").join(known, "record_hash", "left").withColumn("is_new", F.col("known").isNull())
        identified = versions.select("record_hash", *(F.when(F.col("is_new"), F.col(c)).otherwise(F.col(f"known.{c}")).alias(c) for c in FIRST), *LAST, "is_new")
        self._add("versions", identified.observe(counted, F.count_if("is_new").alias("new_versions")), part, state.buckets)

        # Laid into the same buckets, the month's versions meet the stored points without a shuffle of these.
        arrived = self._part(step)
        dealt = self._base([part]).select(*hist.SERIES, "date", *POINT_COLUMNS).repartition(state.buckets, *hist.SERIES)
        self._add("points", dealt.select("*", *(F.lit(None).cast("decimal(12,4)").alias(m) for m in METRICS)), arrived, state.buckets)
        changed = self._changed_points(self._table("points", [*state.points, arrived]), arrived)
        new_point, moved = F.col("old").isNull(), F.col("old.value") != F.col("value")
        differs = new_point | ~F.struct(*METRICS).eqNullSafe(F.struct(*(f"old.{m}" for m in METRICS)))
        whole = state.added_rows > self.fold_share * state.whole_rows
        to_write = F.lit(whole) | differs | ~F.struct(*POINT_COLUMNS).eqNullSafe(F.struct(*(f"old.{c}" for c in POINT_COLUMNS)))
        watched = changed.observe(
            noted, F.count_if(new_point).alias("new_points"), F.count_if(moved).alias("changed_values"), F.count_if(differs).alias("changed_metrics"), F.count_if(to_write).alias("rows")
        )
        self._add("points", watched.where(to_write).drop("old"), part, state.buckets)

        found = dict(noted.get)
        kind, rows = "whole_points" if whole else "points", found.pop("rows")
        report = {"close_month": month, "events": n_events, "new_versions": counted.get["new_versions"], **found}
        self.log.record([(step, "versions", "", part), (step, kind, str(rows), part), (step, "report", json.dumps(report), "")])

    @staticmethod
    def _changed_points(points: DataFrame, arrived: str) -> DataFrame:
        """All ``points`` after the versions of the part ``arrived``, with new metrics and what was stored before as ``old``.

        A known version that came again keeps its place in the order of arrival.
        """
        version = F.struct(*ORDER, "part", *(c for c in POINT_COLUMNS if c not in ORDER))
        stored = F.when(F.col("part") != arrived, F.struct("part", *POINT_COLUMNS, *METRICS))
        latest = points.groupBy(*hist.SERIES, "date").agg(F.max(version).alias("now"), F.max(stored).alias("old"))
        return _with_metrics(latest.select(*hist.SERIES, "date", *(F.col(f"now.{c}").alias(c) for c in POINT_COLUMNS), "old"))


def close_months(spark: SparkSession, root: str, history: DataFrame, valid: DataFrame, closed_in: Column | None = None, **sizes) -> ClosedHistory:
    """Close every month of the ``valid`` messages on top of ``history``, oldest first; closed months are left alone."""
    closed = ClosedHistory(spark, root, **sizes)
    base_seq, not_before = history_bounds(history)
    events = closed.log.read([closed.log.write(by_month(valid, closed_in), "events", ("close_month",))], None)
    closed.start(history, events.count())
    months = events.groupBy("close_month").agg(F.count_distinct("ingest_seq").alias("events"), F.min("ingest_seq").alias("low"), F.max("ingest_seq").alias("high"))
    for month in months.orderBy("close_month").collect():
        own = events.where(F.col("close_month") == month.close_month)
        stamped = own.withColumn("ingest_seq", F.col("ingest_seq") + F.lit(base_seq - month.low)).withColumn("created_at", creation_time(not_before))
        closed.close(month.close_month.isoformat(), stamped.select(*OBSERVATION_COLUMNS), month.events)
        base_seq += month.high - month.low + 1
    return closed
