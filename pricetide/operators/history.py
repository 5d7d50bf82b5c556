"""The versioned observation history and the questions asked of it.

A point is ``(source, normalized_series, date)``. Each distinct
``record_hash`` is one stored version of a point. Versions are merged by
hash: identity (ids, labels, ``ingest_seq``, ``created_at``) comes from the
first arrival and ``value``, ``units``, ``frequency`` from the last. The
latest version of a point is the one first seen last, so a value that comes
back after a revision does not become latest again.

All merges here are ``groupBy`` aggregations with ``min_by``/``max_by``:
they combine partially before the shuffle, so a hot hash or a hot point
(a replayed payload, a heavily revised series) never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exact import pct_change
from pricetide.operators.normalize import OBSERVATION_COLUMNS

POINT = ["source", "normalized_series", "date"]
SERIES = ["normalized_series", "source"]
LATEST_COLUMNS = [
    "source",
    "source_series_id",
    "normalized_series",
    "category",
    "region",
    "date",
    "year",
    "month",
    "value",
    "units",
    "frequency",
]
_LAST_WINS = ("value", "units", "frequency")


def upsert(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stamped incoming rows into the history, one row per ``record_hash``.

    Both inputs have the observation columns. Arrival order is
    ``ingest_seq``: stored rows keep theirs and new rows get larger ones, so
    running the same input again changes nothing and the result does not
    depend on how the input was split into batches.
    """
    rows = history.select(*OBSERVATION_COLUMNS).unionByName(incoming.select(*OBSERVATION_COLUMNS))
    identity = [c for c in OBSERVATION_COLUMNS if c not in _LAST_WINS and c != "record_hash"]
    merged = rows.groupBy("record_hash").agg(
        F.min_by(F.struct(*identity), "ingest_seq").alias("first"),
        F.max_by(F.struct(*_LAST_WINS), "ingest_seq").alias("last"),
    )
    out = {c: F.col(f"first.{c}") for c in identity}
    out.update({c: F.col(f"last.{c}") for c in _LAST_WINS})
    out["record_hash"] = F.col("record_hash")
    return merged.select(*[out[c].alias(c) for c in OBSERVATION_COLUMNS])


def latest_revision(observations: DataFrame) -> DataFrame:
    """The newest first-seen version of each point: greatest ``(created_at, ingest_seq)``."""
    payload = [c for c in LATEST_COLUMNS if c not in POINT]
    latest = observations.groupBy(*POINT).agg(
        F.max_by(F.struct(*payload), F.struct("created_at", "ingest_seq")).alias("v")
    )
    return latest.select(*[F.col(c) if c in POINT else F.col(f"v.{c}").alias(c) for c in LATEST_COLUMNS])


def stored_version_count(observations: DataFrame) -> DataFrame:
    """Stored versions, points and revised points per source and series."""
    per_point = observations.groupBy("source", "normalized_series", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_point.groupBy("source", "normalized_series").agg(
        F.sum("n").cast("long").alias("version_count"),
        F.count(F.lit(1)).alias("point_count"),
        F.count_if(F.col("n") > 1).alias("revised_points"),
    )


def revision_history(observations: DataFrame) -> DataFrame:
    """Per point: versions, first and latest value, and the net revision in percent."""
    order = F.struct("created_at", "ingest_seq")
    per_point = observations.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
    )
    return per_point.select(
        *POINT,
        "version_count",
        "first_value",
        "latest_value",
        pct_change(F.col("latest_value"), F.col("first_value")).alias("net_revision_pct"),
    )


def replay_classes(history: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each stamped, normalized event against everything that arrived before it.

    ``repeat``: its hash arrived before. ``new_point``: nothing earlier had
    its point. ``sub_4dp``: an earlier version of the point has the same
    four-place value. ``revision``: anything else. ``events`` must hold one
    row per message, with ``ingest_seq``.
    """
    keys = ["record_hash", *POINT, "value", "ingest_seq"]
    arrivals = history.select(*keys).unionByName(events.select(*keys))
    first_of_hash = arrivals.groupBy("record_hash").agg(F.min("ingest_seq").alias("hash_first"))
    # First arrival per point and four-place value; the point's first arrival is
    # then taken over these already reduced rows, not over every arrival again.
    first_of_value = arrivals.groupBy(*POINT, "value").agg(F.min("ingest_seq").alias("value_first"))
    first_of_point = first_of_value.groupBy(*POINT).agg(F.min("value_first").alias("point_first"))
    firsts = first_of_value.join(first_of_point, POINT)
    seq = F.col("ingest_seq")
    joined = events.join(first_of_hash, "record_hash").join(firsts, [*POINT, "value"])
    cls = (
        F.when(F.col("hash_first") < seq, F.lit("repeat"))
        .when(F.col("point_first") >= seq, F.lit("new_point"))
        .when(F.col("value_first") < seq, F.lit("sub_4dp"))
        .otherwise(F.lit("revision"))
    )
    return joined.select("topic", "kafka_partition", "kafka_offset", cls.alias("class"))


def raw_archive(valid_typed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """First arrival per ``(source, source_series_id as sent, date, four-place value)``.

    ``valid_typed`` holds valid events with the payload, the id as sent, the
    category as sent, the parsed ``date``, the four-place ``value`` and
    ``ingest_seq`` (arrival order). Later events with a key add nothing. ``keep_arrival``
    adds the first event's ``ingest_seq`` as ``arrival``.
    """
    key = ["source", "source_series_id", "date", "value"]
    first = valid_typed.groupBy(*key).agg(
        F.min_by(F.struct("category", "payload", "kafka_offset"), "ingest_seq").alias("f"), F.min("ingest_seq").alias("arrival")
    )
    return first.select(
        "source",
        "source_series_id",
        F.col("f.category").alias("category"),
        F.col("f.payload").alias("raw_payload_json"),
        "date",
        "value",
        F.col("f.kafka_offset").alias("arrival_offset"),
        *(["arrival"] if keep_arrival else []),
    )


def revision_alerts(observations: DataFrame, first_seq: int, threshold_pct: float) -> DataFrame:
    """Versions that moved their point's latest value by at least ``threshold_pct`` percent when they arrived.

    ``observations`` is the merged history; versions from ``first_seq`` on count as new. The
    order of arrival decides what a version replaced, not the batch it came with. A version
    that replaced a zero is always reported, without a percentage.
    """
    arrived = Window.partitionBy(*POINT).orderBy("ingest_seq")
    seen = observations.select(*POINT, "ingest_seq", F.lag("value").over(arrived).alias("old_value"), F.col("value").alias("new_value"))
    moved = seen.where((F.col("ingest_seq") >= first_seq) & F.col("old_value").isNotNull())
    changed = moved.withColumn("change_pct", pct_change(F.col("new_value"), F.col("old_value")))
    return changed.where((F.col("old_value") == 0) | (F.abs("change_pct") >= F.lit(threshold_pct)))
