"""Readers for the stored tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

- ``series_catalog``: the series the jobs know and their publisher ids.
- ``price_events``: keyed JSON messages as read from the two topics.
- ``file_lines``: raw lines of the files in the landing folder.
- ``landing_files``: one row per landed file.
- ``observations_stored``: the observation history written by earlier loads.

Only the columns a job selects are read: Parquet column pruning and filter
pushdown apply to every reader here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = "series_catalog"
EVENTS = "price_events"
FILE_LINES = "file_lines"
LANDING = "landing_files"
HISTORY = "observations_stored"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file or a folder of part files by a pattern alone."""
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG)


def price_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EVENTS)


def file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILE_LINES)


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDING)


def stored_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HISTORY)
