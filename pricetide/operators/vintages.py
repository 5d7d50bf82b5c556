"""When versions arrived: how late revisions come, and what was known at past dates.

An arrival is a stored row or a valid event, with ``ingest_seq`` (its place in the
arrival order) and ``arrived_at``, the time it came in: ``created_at`` of a stored row,
the broker time of an event. The two need not agree, since events may be late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exact import pct_change
from pricetide.operators.history import POINT, SERIES

ARRIVAL_COLUMNS = ["record_hash", *POINT, "value", "ingest_seq", "arrived_at"]
# A yearly change looks so many rows back.
REACH = 12


def _utc(time: str) -> Column:
    return F.to_utc_timestamp(F.col(time), F.current_timezone())


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def revision_lag_profile(arrivals: DataFrame) -> DataFrame:
    """Per source and lag in calendar months: how many revisions came that long after their month.

    Every version of a point but its first is a revision. ``cumulative_share`` is the
    share of the source's revisions with this lag or a smaller one.
    """
    versions = arrivals.groupBy("record_hash").agg(F.min_by(F.struct(*POINT, "arrived_at", "ingest_seq"), "ingest_seq").alias("v")).select("v.*")
    lag = _month_number(_utc("arrived_at")) - _month_number(F.col("date"))
    # A point's versions are counted by lag first, so its window holds a row for each month at most.
    counted = versions.groupBy(*POINT, lag.alias("lag_months")).agg(F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy(*POINT))
    revisions = counted.select("source", "lag_months", (F.col("n") - F.when(is_first, 1).otherwise(0)).alias("n"))
    profile = revisions.groupBy("source", "lag_months").agg(F.sum("n").alias("revisions")).where("revisions > 0")
    own = Window.partitionBy("source")
    share = F.sum("revisions").over(own.orderBy("lag_months")) / F.sum("revisions").over(own)
    return profile.select("source", "lag_months", "revisions", share.cast("double").alias("cumulative_share"))


def by_first_vintage(arrivals: DataFrame) -> DataFrame:
    """Arrivals of one version merged by ``known``, the first quarter start after they came in (UTC)."""
    known = F.add_months(F.trunc(_utc("arrived_at"), "quarter"), 3)
    return arrivals.groupBy("record_hash", *POINT, known.alias("known")).agg(
        F.min("ingest_seq").alias("first"), F.max("ingest_seq").alias("last"), F.max_by("value", "ingest_seq").alias("value")
    )


def _out_of_sight(merged: DataFrame) -> DataFrame:
    """``steps`` of each series: from ``known`` on, no snapshot needs months before ``since``.

    A snapshot takes the latest month and the row REACH before it. Months only come in, so
    what has that many later ones never counts again.
    """
    arrived = merged.groupBy(*SERIES, "known").agg(_newest(F.collect_set("date")).alias("dates"))
    so_far = Window.partitionBy(*SERIES).orderBy("known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dates = arrived.select(*SERIES, "known", _newest(F.array_distinct(F.flatten(F.collect_list("dates").over(so_far)))).alias("dates"))
    full = dates.where(F.size("dates") > REACH).select(*SERIES, F.struct("known", F.array_min("dates").alias("since")).alias("step"))
    return full.groupBy(*SERIES).agg(F.sort_array(F.collect_list("step")).alias("steps"))


def _newest(dates: Column) -> Column:
    return F.slice(F.sort_array(dates, asc=False), 1, REACH + 1)


def seen_versions(merged: DataFrame, last_vintage: Column) -> DataFrame:
    """The versions of each series' last months at every ``vintage``, each as known then; see :func:`vintage_snapshots`."""
    version = Window.partitionBy("record_hash").orderBy("known")
    so_far = version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("known").over(version), -3), last_vintage)
    states = merged.select(
        *POINT, "known", F.min("first").over(so_far).alias("first"), F.max_by("value", "last").over(so_far).alias("value"), until.alias("until")
    )
    gone = F.get(F.filter("steps", lambda step: step["since"] > F.col("date")), F.lit(0))["known"]
    placed = states.join(_out_of_sight(merged), SERIES, "left").withColumn("until", F.least("until", F.add_months(gone, -3)))
    vintages = F.when(F.col("until") >= F.col("known"), F.sequence("known", "until", F.expr("INTERVAL 3 MONTHS")))
    return placed.select(*POINT, "first", "value", F.explode(vintages).alias("vintage"))


def vintage_snapshots(merged: DataFrame, last_vintage: Column) -> DataFrame:
    """The latest month, value and yearly change of each series as known at every quarter start.

    ``merged`` comes from :func:`by_first_vintage`. Each vintage sees only what had
    arrived by then, in arrival order, as if nothing came later.
    """
    latest = seen_versions(merged, last_vintage).groupBy("vintage", *POINT).agg(F.max_by("value", "first").alias("value"))
    series = ["vintage", *SERIES]
    year_before = F.lag("value", REACH).over(Window.partitionBy(*series).orderBy("date"))
    last = latest.withColumn("before", year_before).groupBy(*series).agg(F.max_by(F.struct("date", "value", "before"), "date").alias("l"))
    return last.select(
        *series, F.col("l.date").alias("last_date"), F.col("l.value").alias("last_value"), pct_change(F.col("l.value"), F.col("l.before")).alias("last_pct_change_12m")
    )
