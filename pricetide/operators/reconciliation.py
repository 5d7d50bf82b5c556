"""Did every observation of the landed files reach the history?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_ymd
from pricetide.functions.text import clean_label
from pricetide.operators.history import POINT


def stored_values(observations: DataFrame) -> DataFrame:
    """Each point's distinct values, with the place of the last version that has it."""
    return observations.groupBy(*POINT, "value").agg(F.max(F.struct("created_at", "ingest_seq")).alias("stored"))


def reconcile(file_events: DataFrame, values: DataFrame) -> DataFrame:
    """One row per file event with the history's latest value of its point and what became of its own.

    ``missing``: the history lacks the point. ``current``: the latest value is the file's.
    ``superseded``: an older version has the file's value. ``different``: none has. Values are
    compared at four places, as the history stores them; ``values`` comes from :func:`stored_values`.
    """
    sent = file_events.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "source",
        "source_series_id",
        clean_label(F.col("normalized_series")).alias("normalized_series"),
        parse_ymd(F.col("date")).alias("date"),
        F.col("value").cast("double").alias("file_value"),
        F.col("value").cast("double").try_cast("decimal(12,4)").alias("value"),
    )
    latest = values.groupBy(*POINT).agg(F.max_by("value", "stored").alias("history_value"))
    found = sent.join(latest, POINT, "left").join(values.select(*POINT, "value", F.lit(True).alias("held")), [*POINT, "value"], "left")
    status = (
        F.when(F.col("history_value").isNull(), "missing")
        .when(F.col("history_value") == F.col("value"), "current")
        .when(F.col("held"), "superseded")
        .otherwise("different")
    )
    return found.select(
        "file_name", "line_no", "source", "source_series_id", "normalized_series", "date", "file_value", "history_value", status.alias("status")
    )
