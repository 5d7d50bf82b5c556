"""Carrying a value forward through a whole table in sorted order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored


def carry_forward(rows: DataFrame, order: list[str], value: str, into: str, before: bool = False) -> DataFrame:
    """Add ``into``: the last non-null ``value`` up to each row in ascending ``order``, or ``before`` it.

    The rows are dealt into sorted ranges, each is swept by itself, and what a range ends
    with goes on to the next ones. ``order`` should tell all rows apart, so that no range
    holds too many equal ones. Only one row for each range meets in one task.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "sweep")
    own = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    ends = ranges.where(F.col(value).isNotNull()).groupBy("__range").agg(F.max_by(value, F.struct(*order)).alias("__end"))
    starts = (
        ranges.select("__range").distinct().join(ends, "__range", "left")
        .select("__range", F.last("__end", ignorenulls=True).over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)).alias("__start"))
    )
    return (
        ranges.withColumn(into, F.last(value, ignorenulls=True).over(own)).join(F.broadcast(starts), "__range")
        .withColumn(into, F.coalesce(into, "__start")).drop("__range", "__start")
    )
