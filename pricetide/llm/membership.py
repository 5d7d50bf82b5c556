"""A cheap first test of which rows can have a partner in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter; its table has a row of two longs for every 64 of them, 4 MB in all.
BITS = 1 << 24


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("bit"), key), F.lit(BITS))


def with_possible(rows: DataFrame, key: str, ids: DataFrame, into: str) -> DataFrame:
    """Add ``into``: false only where ``key`` is surely not among the values of the one column of ``ids``.

    The filter that is broadcast has a fixed greatest size, whatever the size of ``ids``; with
    very many ids more rows pass it. Rows that pass still need a join.
    """
    bits = ids.select(_bit(ids[ids.columns[0]]).alias("__bit"))
    words = bits.groupBy(F.shiftright("__bit", 6).alias("__word")).agg(F.expr("bit_or(shiftleft(1L, cast(__bit % 64 as int)))").alias("__mask"))
    own = rows.withColumn("__bit", _bit(F.col(key)))
    joined = own.join(F.broadcast(words), F.shiftright("__bit", 6) == F.col("__word"), "left")
    return joined.withColumn(into, F.coalesce(F.expr("bit_get(__mask, cast(__bit % 64 as int)) = 1"), F.lit(False))).drop("__bit", "__word", "__mask")


def only_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among the values of ``ids``; most others are left out before they are shuffled."""
    name = ids.columns[0]
    return with_possible(rows, key, ids, "__possible").where("__possible").drop("__possible").join(ids.select(F.col(name).alias(key)), key, "left_semi")
