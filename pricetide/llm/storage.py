"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetide.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and every later plan sees the same rows.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
