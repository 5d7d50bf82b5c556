"""Both publishers' view of one series, side by side or spliced into one index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.metrics import lag_change_and_mean


def _of(source: str, value: str) -> Column:
    return F.max(F.when(F.col("source") == source, F.col(value)))


def series_month_matrix(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog row and month: each publisher's latest value and yearly change, null where it has none.

    Catalog rows that share a canonical series each get all of its months.
    """
    yearly = lag_change_and_mean(latest, {"pct_change_12m": 12}, {}).where(F.col("source").isin("bls", "imf"))
    months = yearly.groupBy("normalized_series", "date").agg(
        *(_of(source, column).alias(f"{source}_{column}") for column in ("value", "pct_change_12m") for source in ("bls", "imf"))
    )
    return catalog.select("category", "label", "normalized_series").join(months, "normalized_series").select(
        "category", "label", "normalized_series", "date", "bls_value", "imf_value", "bls_pct_change_12m", "imf_pct_change_12m"
    )


def spliced_index(latest: DataFrame) -> DataFrame:
    """One index per series: the ``bls`` months, with gaps filled by ``imf`` values at the same level.

    The level is the ratio of both publishers' sums over the months they share. It is 1
    for series that ``bls`` lacks altogether, and unknown (null values) for series with
    months of both but none in common, or whose shared ``imf`` values add up to 0.
    """
    months = latest.where(F.col("source").isin("bls", "imf")).groupBy("normalized_series", "date").agg(
        _of("bls", "value").alias("bls"), _of("imf", "value").alias("imf")
    )
    series = Window.partitionBy("normalized_series")  # at most one row for each month
    shared = F.col("bls").isNotNull() & F.col("imf").isNotNull()
    sums = [F.sum(F.when(shared, F.col(name))).over(series).cast("double") for name in ("bls", "imf")]
    link = F.when(F.count("bls").over(series) == 0, F.lit(1.0)).otherwise(F.try_divide(*sums))
    return months.withColumn("link", link).select(
        "normalized_series",
        "date",
        F.when(F.col("bls").isNotNull(), F.lit("bls")).otherwise(F.lit("imf")).alias("origin"),
        F.coalesce(F.col("bls").cast("double"), F.col("imf").cast("double") * F.col("link")).alias("value"),
    )
