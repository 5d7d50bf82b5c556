"""What the indexes say about prices in general: underlying inflation, and amounts in constant prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.catalog import category_series, in_catalog

TRIMMED_PERCENT = 8


def _mean_without(lowest_and_highest: Column) -> Column:
    """Mean of a month's values after leaving out that many from each end.

    Rows are distinct values with their ``count`` and the number of values ``below`` them.
    """
    first, end = lowest_and_highest, F.col("series_count") - lowest_and_highest
    kept = F.greatest(F.least(F.col("below") + F.col("count"), end) - F.greatest(F.col("below"), first), F.lit(0))
    return F.sum(F.col("change") * kept).cast("double") / F.sum(kept)


def core_inflation(metrics: DataFrame, catalog: DataFrame, headline: str) -> DataFrame:
    """Per source and month: median and trimmed mean of all series' yearly changes, beside the headline's.

    The ``headline`` category is an overall index itself, so its series is shown but not
    counted. All others weigh the same. The trimmed mean leaves out ``TRIMMED_PERCENT`` of
    the values, rounded down, at each end. Equal changes are counted before they are put in order.
    """
    overall = category_series(catalog, headline).select("normalized_series", F.lit(True).alias("overall"))
    changes = in_catalog(metrics.where(F.col("pct_change_12m").isNotNull()), catalog).join(overall, "normalized_series", "left")
    is_overall = F.col("overall").isNotNull()
    counted = changes.groupBy("source", "date", F.col("pct_change_12m").alias("change")).agg(
        F.count_if(~is_overall).alias("count"), F.max(F.when(is_overall, F.col("pct_change_12m"))).alias("headline")
    )
    month = Window.partitionBy("source", "date")
    ordered = counted.select(
        "*",
        F.sum("count").over(month).alias("series_count"),
        (F.sum("count").over(month.orderBy("change")) - F.col("count")).alias("below"),
    )
    n = F.col("series_count")
    return ordered.where(n > 0).groupBy("source", "date", "series_count").agg(
        _mean_without(F.floor((n - 1) / 2)).alias("median_12m"),
        _mean_without(F.floor(n * TRIMMED_PERCENT / 100)).alias("trimmed_mean_12m"),
        (F.sum(F.when(F.col("change") > 0, F.col("count")).otherwise(0)) / F.first("series_count")).alias("rising_share"),
        F.max("headline").alias("headline_12m"),
    ).select("source", "date", "series_count", "median_12m", "trimmed_mean_12m", "rising_share", "headline_12m")


def in_constant_prices(amounts: DataFrame, index: DataFrame, amount: str, day: str) -> DataFrame:
    """Add ``index_date`` and ``constant_price``: the ``amount`` at the prices of the index's last month.

    ``index`` holds ``date`` and ``value`` of a single index, so at most one row for each day
    of the calendar: it is broadcast, and ``amounts`` are neither shuffled nor sorted. A day
    takes the last value known by then. Days before the first value, and null ones, get nulls.
    """
    levels = index.where(F.col("value") > 0).select("date", F.col("value").cast("double").alias("level"))
    in_order = Window.orderBy("date")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = levels.select(
        F.col("date").alias("index_date"),
        F.lead("date").over(in_order).alias("next index date"),
        (F.last("level").over(whole) / F.col("level")).alias("to last prices"),
    )
    # A span is listed under every year that it touches, so a day meets the spans of one year only.
    last_year = F.coalesce(F.year("next index date"), F.lit(9999))
    by_year = spans.withColumn("index year", F.explode(F.sequence(F.year("index_date"), F.greatest(last_year, F.year("index_date")))))
    on = F.to_date(F.col(day))
    valid = (F.year(on) == F.col("index year")) & (on >= F.col("index_date")) & (F.col("next index date").isNull() | (on < F.col("next index date")))
    priced = amounts.join(F.broadcast(by_year), valid, "left")
    return priced.withColumn("constant_price", F.col(amount) * F.col("to last prices")).drop("next index date", "to last prices", "index year")
