"""Inflation metrics over the latest version of each point.

Per ``(normalized_series, source)``, rows ordered by date:

- ``pct_change_1m``: percent change from the previous row.
- ``pct_change_12m``: percent change from the row 12 rows back.
- ``rolling_avg_3m``: mean index level of this row and up to two before it.

Steps back count rows, not calendar months: a series with a gap has a
"12-month" change that spans 13 months. Gaps are never filled. Every metric
is an exact fraction of the ``decimal(12,4)`` values, rounded once to four
places half away from zero, and is null on a missing or zero base.

The window groups are bounded by the number of months a series spans, so
hot series cost no more here than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exact import (
    pct_change_units_long,
    round_ratio,
    round_ratio_long,
    scaled_units,
    units_to_decimal,
)

SERIES = ["normalized_series", "source"]
METRIC_COLUMNS = ["date", "normalized_series", "source", "pct_change_1m", "pct_change_12m", "rolling_avg_3m"]


def _series_window():
    return Window.partitionBy(*SERIES).orderBy("date")


def lag_change_and_mean(latest: DataFrame, lags: dict[str, int], widths: dict[str, int], within: tuple[str, ...] = ()) -> DataFrame:
    """Percent changes over the given row lags and means over the given widths.

    ``lags`` maps an output name to a number of rows back; ``widths`` maps an
    output name to a frame width (this row and ``width - 1`` before it, at
    most a million). All outputs share one window, so Spark plans a single
    sort per series. ``within`` names columns that a series fixes; rows that are already
    partitioned by them are not shuffled again.
    """
    w = Window.partitionBy(*within, *SERIES).orderBy("date")
    u = F.col("_u")
    cols = {}
    for name, n in lags.items():
        cols[name] = units_to_decimal(pct_change_units_long(u, F.lag(u, n).over(w)))
    for name, width in widths.items():
        frame = w.rowsBetween(-(width - 1), Window.currentRow)
        cols[name] = units_to_decimal(round_ratio_long(F.sum(u).over(frame), F.count(u).over(frame)))
    # Values are below 1e8, so ten-thousandths fit a long with room to spare.
    with_units = latest.withColumn("_u", scaled_units(F.col("value")).cast("long"))
    return with_units.select("*", *[c.alias(n) for n, c in cols.items()]).drop("_u")


def derive_metrics(latest: DataFrame) -> DataFrame:
    """The derived table: date, series, source and the three standard metrics."""
    m = lag_change_and_mean(
        latest,
        {"pct_change_1m": 1, "pct_change_12m": 12},
        {"rolling_avg_3m": 3},
    )
    return m.select(*METRIC_COLUMNS)


def pct_change_lag_n(latest: DataFrame, n: int = 6, width: int = 6) -> DataFrame:
    """Percent change over ``n`` rows back and the mean over ``width`` rows."""
    m = lag_change_and_mean(latest, {"pct_change_n": n}, {"rolling_avg_w": width})
    return m.select("date", "normalized_series", "source", "pct_change_n", "rolling_avg_w")


def rebase_index(latest: DataFrame, base_year: int = 2015) -> DataFrame:
    """Each series and source rebased to an average of 100 over ``base_year``.

    ``rebased = value / base * 100`` where ``base`` is the mean value of the
    group's rows dated in the base year; null without such rows or on a zero
    base. Computed exactly: ``value * count * 100 / sum``.
    """
    w = Window.partitionBy(*SERIES)
    u = scaled_units(F.col("value"))
    in_base = F.year("date") == F.lit(base_year)
    base_sum = F.sum(F.when(in_base, u)).over(w)
    base_cnt = F.count(F.when(in_base, F.lit(1))).over(w)
    rebased_units = round_ratio(u * base_cnt * F.lit(1000000), base_sum)
    return latest.select(
        "normalized_series",
        "source",
        "date",
        units_to_decimal(F.when(base_cnt > 0, rebased_units)).alias("rebased"),
    )


def month_coverage_gaps(latest: DataFrame) -> DataFrame:
    """Calendar months missing inside each series' span, and shifted yearly changes."""
    w = _series_window()
    month_idx = F.year("date") * 12 + F.month("date")
    with_lag = latest.select(
        *SERIES,
        "date",
        month_idx.alias("m"),
        F.lag(month_idx, 12).over(w).alias("m12"),
    )
    g = with_lag.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("m").alias("months_present"),
        F.min("m").alias("m_first"),
        F.max("m").alias("m_last"),
        F.count_if(F.col("m12").isNotNull() & (F.col("m12") != F.col("m") - 12)).alias("yoy_shifted_rows"),
    )
    return g.select(
        *SERIES,
        "first_date",
        "last_date",
        "months_present",
        ((F.col("m_last") - F.col("m_first") + 1).cast("long") - F.col("months_present")).alias("months_missing"),
        "yoy_shifted_rows",
    )


def series_latest_snapshot(latest: DataFrame, metrics: DataFrame) -> DataFrame:
    """Latest month per series and source, its value and its yearly change."""
    joined = latest.select(*SERIES, "date", "value").join(
        metrics.select(*SERIES, "date", "pct_change_12m"), [*SERIES, "date"], "left"
    )
    g = joined.groupBy(*SERIES).agg(
        F.max_by(F.struct("date", "value", "pct_change_12m"), "date").alias("l")
    )
    return g.select(
        *SERIES,
        F.col("l.date").alias("last_date"),
        F.col("l.value").alias("last_value"),
        F.col("l.pct_change_12m").alias("last_pct_change_12m"),
    )


def source_divergence(metrics: DataFrame) -> DataFrame:
    """Per series and month with both publishers' yearly change: both values and the gap."""
    pct = F.col("pct_change_12m")
    g = (
        metrics.where(pct.isNotNull() & F.col("source").isin("bls", "imf"))
        .groupBy("normalized_series", "date")
        .agg(
            F.max(F.when(F.col("source") == "bls", pct)).alias("bls_pct_change_12m"),
            F.max(F.when(F.col("source") == "imf", pct)).alias("imf_pct_change_12m"),
        )
    )
    both = g.where(F.col("bls_pct_change_12m").isNotNull() & F.col("imf_pct_change_12m").isNotNull())
    return both.select(
        "normalized_series",
        "date",
        "bls_pct_change_12m",
        "imf_pct_change_12m",
        (F.col("imf_pct_change_12m") - F.col("bls_pct_change_12m")).cast("decimal(13,4)").alias("gap"),
    )


def approx_yoy_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the yearly change per source.

    ``percentile_approx`` keeps a bounded sketch per group, so one pass and a
    tiny shuffle suffice; with the default accuracy the rank error is at most
    ``n / accuracy``.
    """
    pct = F.col("pct_change_12m").cast("double")
    g = (
        metrics.where(F.col("pct_change_12m").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(pct, [0.5, 0.9], accuracy).alias("q"),
        )
    )
    return g.select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
