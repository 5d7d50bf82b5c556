"""The series catalog and joins against it.

The catalog grows with the number of series, so no join forces a broadcast:
adaptive execution picks one when the measured size is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ["source", "source_series_id", "category", "label", "normalized_series"]


def series_lookup(catalog: DataFrame) -> DataFrame:
    """One row per publisher id: a ``bls`` row per non-null ``bls_series_id``, an ``imf`` row per ``imf_series_id``."""
    pairs = F.array(
        F.struct(F.lit("bls").alias("source"), F.col("bls_series_id").alias("source_series_id")),
        F.struct(F.lit("imf").alias("source"), F.col("imf_series_id").alias("source_series_id")),
    )
    exploded = catalog.select("category", "label", "normalized_series", F.explode(pairs).alias("p"))
    return exploded.where(F.col("p.source_series_id").isNotNull()).select(
        F.col("p.source").alias("source"),
        F.col("p.source_series_id").alias("source_series_id"),
        "category",
        "label",
        "normalized_series",
    )


def publisher_ids(catalog: DataFrame, source: str) -> DataFrame:
    """``source_series_id -> category, normalized_series`` for one publisher, one row per id."""
    ids = series_lookup(catalog).where(F.col("source") == source)
    per_id = ids.groupBy("source_series_id").agg(
        F.min_by(F.struct("category", "normalized_series"), "category").alias("c")
    )
    return per_id.select("source_series_id", "c.category", "c.normalized_series")


def catalog_series(catalog: DataFrame) -> DataFrame:
    """The distinct canonical series names of the catalog."""
    return catalog.select("normalized_series").distinct()


def in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``normalized_series`` is in the catalog."""
    return df.join(catalog_series(catalog), "normalized_series", "left_semi")


def category_series(catalog: DataFrame, category: str) -> DataFrame:
    """The catalog row of one category (zero or one row)."""
    return catalog.where(F.col("category") == F.lit(category))


def catalog_coverage(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Per catalog row and publisher: the catalog's id and the latest points held."""
    pairs = F.array(
        F.struct(F.lit("bls").alias("source"), F.col("bls_series_id").alias("source_series_id")),
        F.struct(F.lit("imf").alias("source"), F.col("imf_series_id").alias("source_series_id")),
    )
    rows = catalog.select("category", "normalized_series", F.explode(pairs).alias("p")).select(
        "category", "normalized_series", "p.source", "p.source_series_id"
    )
    counts = latest.groupBy("normalized_series", "source").agg(F.count(F.lit(1)).alias("latest_points"))
    joined = rows.join(counts, ["normalized_series", "source"], "left")
    return joined.select(
        "category",
        "source",
        "source_series_id",
        F.coalesce(F.col("latest_points"), F.lit(0)).cast("long").alias("latest_points"),
    )
