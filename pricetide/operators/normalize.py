"""Normalization of valid events and their arrival stamps.

A normalized event has trimmed, lower-cased labels, a parsed date, integer
year and month copied from the payload (not derived from the date), the
number sent as ``value_double``, the four-place ``value`` and the
``record_hash`` that identifies the version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_ymd
from pricetide.functions.hashing import record_hash
from pricetide.functions.text import clean_label, strip_space
from pricetide.sources.events import POSITION, SUBSCRIBED_TOPICS

VALUE_TYPE = "decimal(12,4)"

# Room for this many partitions per topic in the arrival number.
PARTITION_SLOTS = 1 << 16

NORMALIZED_COLUMNS = [
    *POSITION,
    "source",
    "source_series_id",
    "normalized_series",
    "category",
    "region",
    "date",
    "year",
    "month",
    "value",
    "value_double",
    "units",
    "frequency",
    "record_hash",
]

OBSERVATION_COLUMNS = [
    "ingest_seq",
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
    "record_hash",
    "created_at",
]


def normalize(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalize valid events (payload fields as text) into typed columns.

    ``keep`` names the columns carried through ahead of the event fields (by
    default the topic position). Four-place ``value`` comes from the double's shortest decimal form,
    rounded half up, so ``100.00005`` is stored as ``100.0001``.
    """
    value_double = F.col("value").try_cast("double")
    source_series_id = strip_space(F.col("source_series_id"))
    normalized_series = clean_label(F.col("normalized_series"))
    date = parse_ymd(F.col("date"))
    typed = valid.select(
        *(POSITION if keep is None else keep),
        F.col("source"),
        source_series_id.alias("source_series_id"),
        normalized_series.alias("normalized_series"),
        clean_label(F.col("category")).alias("category"),
        clean_label(F.col("region")).alias("region"),
        date.alias("date"),
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        value_double.try_cast(VALUE_TYPE).alias("value"),
        value_double.alias("value_double"),
        clean_label(F.col("units")).alias("units"),
        clean_label(F.col("frequency")).alias("frequency"),
    )
    return typed.withColumn(
        "record_hash",
        record_hash(
            F.col("source"),
            F.col("source_series_id"),
            F.col("normalized_series"),
            F.col("date"),
            F.col("value_double"),
        ),
    )


def subscribed(messages: DataFrame, topics: tuple[str, ...] = SUBSCRIBED_TOPICS) -> DataFrame:
    """Only the messages of the subscribed topics."""
    return messages.where(F.col("topic").isin(*topics))


def arrival_number(base_seq: int, topics: tuple[str, ...] = SUBSCRIBED_TOPICS) -> Column:
    """An increasing 64-bit arrival number computed from the topic position alone.

    Arrival order is ``kafka_offset``, then topic (in sorted name order), then
    partition, so the number is ``base + (offset * topics + topic) * slots +
    partition``. It needs no sort or shuffle, and it is the same whether the
    messages come in one batch or many, so replays and restarts renumber
    nothing.
    """
    ordered = sorted(topics)
    topic_idx = F.array_position(F.array(*[F.lit(t) for t in ordered]), F.col("topic")) - F.lit(1)
    offset_stride = len(ordered) * PARTITION_SLOTS
    return (
        F.lit(base_seq).cast("long")
        + F.col("kafka_offset").cast("long") * F.lit(offset_stride).cast("long")
        + topic_idx.cast("long") * F.lit(PARTITION_SLOTS).cast("long")
        + F.col("kafka_partition").cast("long")
    )


def position_of(arrival: str, base_seq: int, topics: tuple[str, ...] = SUBSCRIBED_TOPICS) -> list[Column]:
    """The topic position that :func:`arrival_number` gave this number."""
    ordered = sorted(topics)
    place = F.col(arrival) - F.lit(base_seq)
    topic_and_offset = F.shiftright(place, PARTITION_SLOTS.bit_length() - 1)
    topic = F.pmod(topic_and_offset, F.lit(len(ordered)))
    return [
        F.element_at(F.array(*[F.lit(t) for t in ordered]), (topic + 1).cast("int")).alias("topic"),
        F.pmod(place, F.lit(PARTITION_SLOTS)).cast("int").alias("kafka_partition"),
        ((topic_and_offset - topic).cast("decimal(20,0)") / F.lit(len(ordered))).cast("long").alias("kafka_offset"),
    ]


def history_bounds(history: DataFrame) -> tuple[int, object]:
    """(next free ingest_seq, greatest created_at) of a stored history.

    One small aggregate; with Parquet aggregate pushdown on it reads only
    file footers.
    """
    row = history.agg(F.max("ingest_seq").alias("s"), F.max("created_at").alias("c")).first()
    next_seq = 0 if row is None or row["s"] is None else int(row["s"]) + 1
    return next_seq, (None if row is None else row["c"])


def creation_time(not_before) -> Column:
    """Creation time of new rows: now, but never before ``not_before``."""
    now = F.current_timestamp()
    if not_before is None:
        return now
    return F.greatest(now, F.lit(not_before).cast("timestamp"))


def stamp(
    events: DataFrame,
    base_seq: int,
    not_before=None,
    topics: tuple[str, ...] = SUBSCRIBED_TOPICS,
) -> DataFrame:
    """Add ``ingest_seq`` and ``created_at`` to rows carrying a topic position."""
    return events.withColumn("ingest_seq", arrival_number(base_seq, topics)).withColumn(
        "created_at", creation_time(not_before)
    )


def as_observations(stamped: DataFrame) -> DataFrame:
    """Stamped normalized events in the observation table's column order."""
    return stamped.select(*OBSERVATION_COLUMNS)
