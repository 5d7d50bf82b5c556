"""Declared constraints of the observation table, checked as Spark aggregates.

Parquet enforces none of them, so a validation job counts violations:

- ``null_field``: rows with a null in any column.
- ``duplicate_record_hash``: record hashes held by more than one row.
- ``duplicate_ingest_seq``: arrival numbers held by more than one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = ("null_field", "duplicate_record_hash", "duplicate_ingest_seq")


class ConstraintViolation(RuntimeError):
    """Raised by a strict check when any rule is violated."""


def _duplicates(df: DataFrame, key: str, rule: str) -> DataFrame:
    dup = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return dup.agg(F.count_if(F.col("n") > 1).alias("violations")).select(
        F.lit(rule).alias("rule"), F.col("violations").cast("long")
    )


def constraint_violations(table: DataFrame, strict: bool = False) -> DataFrame:
    """One row per rule, always all three, with its violation count."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in table.columns])
    nulls = table.agg(F.count_if(any_null).alias("violations")).select(
        F.lit("null_field").alias("rule"), F.col("violations").cast("long")
    )
    result = nulls.unionByName(_duplicates(table, "record_hash", "duplicate_record_hash")).unionByName(
        _duplicates(table, "ingest_seq", "duplicate_ingest_seq")
    )
    if strict:
        bad = [r.asDict() for r in result.where(F.col("violations") > 0).collect()]
        if bad:
            raise ConstraintViolation(f"constraint violations: {bad}")
    return result
