"""Jobs that analyse the merged history: core inflation, seasons, forecasts, constant prices, and what loads lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import price_level, reconciliation, seasonality
from pricetide.plans.file_jobs import file_events
from pricetide.plans.history_jobs import HEADLINE, derived, latest, observations
from pricetide.session import written
from pricetide.sources import tables


def core_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How high is inflation per month and publisher if single jumps don't count?"""
    return price_level.core_inflation(derived(spark, base_dir), tables.catalog(spark, base_dir), HEADLINE)


def seasonal_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series without its yearly pattern, so that adjusted and unadjusted publishers compare."""
    return seasonality.seasonal_adjustment(latest(spark, base_dir))


def index_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series' next twelve months, and how well the last twelve would have been foreseen."""
    return seasonality.index_forecast(latest(spark, base_dir))


def orders_in_constant_prices(spark: SparkSession, base_dir: str, category: str = HEADLINE, source: str = "bls") -> DataFrame:
    """Every order's total in the prices of the latest month of one category's index."""
    index = latest(spark, base_dir, category).where(F.col("source") == source)
    orders = tables.read_table(spark, base_dir, "orders").select("o_orderkey", "o_totalprice", "o_orderdate")
    return price_level.in_constant_prices(orders, index, "o_totalprice", "o_orderdate").drop("o_orderdate")


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which observations of the landed files are lost, superseded or stored with another value?"""
    values = written(reconciliation.stored_values(observations(spark, base_dir)), "load_reconciliation")
    return reconciliation.reconcile(file_events(spark, base_dir), values)
