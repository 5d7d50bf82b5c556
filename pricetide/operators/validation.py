"""Event validation: the first broken rule of each message, or none.

Rules, checked in this order (the first failure is the reason):

1. ``bad_json``: the payload is not a JSON object.
2. ``missing_field``: a required field is absent or JSON null.
3. ``bad_source``: ``source`` is not exactly ``bls`` or ``imf``.
4. ``bad_date``: ``date`` is not a real ``yyyy-m-d`` calendar date.
5. ``bad_number``: ``year``/``month`` not integers, or ``value`` not a finite number.
6. ``out_of_range``: ``value`` rounded to four places reaches 100,000,000.
7. ``too_long``: ``category`` as sent is longer than 100 characters.

These mirror the storage constraints of the observation table, so a valid
event can always be stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import is_calendar_date
from pricetide.functions.text import clean_label, is_integer_text, is_number_text, strip_space
from pricetide.operators.catalog import series_lookup
from pricetide.sources.events import (
    ARRIVAL_ORDER,
    POSITION,
    REQUIRED_FIELDS,
    distinct_messages,
    with_payload_fields,
)

SOURCES = ("bls", "imf")
MAX_CATEGORY_LENGTH = 100
VALUE_TYPE = "decimal(12,4)"

REASONS = (
    "bad_json",
    "missing_field",
    "bad_source",
    "bad_date",
    "bad_number",
    "out_of_range",
    "too_long",
)


def reject_reason() -> Column:
    """The first rule a decoded message breaks, or null for a valid event."""
    missing = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in REQUIRED_FIELDS])
    value = F.col("value")
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(~F.col("source").isin(*SOURCES), F.lit("bad_source"))
        .when(~is_calendar_date(F.col("date")), F.lit("bad_date"))
        .when(
            ~is_integer_text(F.col("year"))
            | ~is_integer_text(F.col("month"))
            | ~is_number_text(value),
            F.lit("bad_number"),
        )
        .when(value.try_cast("double").try_cast(VALUE_TYPE).isNull(), F.lit("out_of_range"))
        .when(F.length("category") > MAX_CATEGORY_LENGTH, F.lit("too_long"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its payload fields and a ``reason`` (null when valid).

    Redelivered copies are kept; callers that need one row per message
    deduplicate, and aggregations keyed by content absorb them for free.
    """
    return with_payload_fields(messages).withColumn("reason", reject_reason())


def recheck(rejected: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rejected messages validated again, with their source cleaned and missing labels looked up.

    A missing category or series is that of the one catalog row with the publisher's id;
    it stays missing if no row or several have it. ``reason`` is null for messages that now pass.
    """
    ids = series_lookup(catalog).groupBy(F.col("source").alias("_source"), F.col("source_series_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("category").alias("_category"), F.first("normalized_series").alias("_series")
    ).where("_rows = 1")
    cleaned = rejected.withColumn("source", clean_label(F.col("source")))
    found = cleaned.join(ids, (F.col("source") == F.col("_source")) & (strip_space(F.col("source_series_id")) == F.col("_id")), "left")
    filled = found.withColumns({"category": F.coalesce("category", "_category"), "normalized_series": F.coalesce("normalized_series", "_series")})
    return filled.withColumn("reason", reject_reason()).select(*rejected.columns)


def quarantine(messages: DataFrame) -> DataFrame:
    """One row per rejected message: its position, the reason and the payload."""
    rejected = classify_messages(messages).where(F.col("reason").isNotNull())
    return distinct_messages(rejected).select(*POSITION, "reason", "payload")


def valid_events(messages: DataFrame) -> DataFrame:
    """Messages that break no rule, with their payload fields as text."""
    return classify_messages(messages).where(F.col("reason").isNull())


def reject_reason_summary(rejected: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason, with the first and last offsets."""
    return rejected.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def first_rejected(rejected: DataFrame) -> DataFrame:
    """The earliest rejected message in arrival order (zero or one row)."""
    first = rejected.agg(F.min_by(F.struct(*POSITION, "reason"), F.struct(*ARRIVAL_ORDER)).alias("m"))
    return first.where(F.col("m").isNotNull()).select("m.*")


class InvalidEventError(RuntimeError):
    """Raised by strict loads at the first invalid message."""
