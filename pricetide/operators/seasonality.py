"""Yearly patterns of index series: seasonal adjustment and forecasts.

A group is one series of one source. Its months are brought together in one row, which is
bounded by the months the series spans, and models are fitted to whole Arrow batches of groups.
Rows whose value is not above 0 have no logarithm and take no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pricetide.operators.metrics import SERIES

TREND_STIFFNESS = 14400.0
MIN_HISTORY = 36
_FIT = StructType([StructField("season", DoubleType()), StructField("trend", DoubleType())])


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def by_series(latest: DataFrame) -> DataFrame:
    """One row per group, with its ``points`` in date order: ``month`` counts calendar months, ``log`` is ln(value)."""
    point = F.struct("date", "value", _month_number(F.col("date")).alias("month"), F.ln(F.col("value").cast("double")).alias("log"))
    return latest.where(F.col("value") > 0).groupBy(*SERIES).agg(F.sort_array(F.collect_list(point)).alias("points"))


# --- seasonal adjustment ---------------------------------------------------


def _solve_stiff(counts: np.ndarray, right: np.ndarray, stiffness: float) -> np.ndarray:
    """Solve ``(diag(counts) + stiffness * D'D) x = right`` for every column, D taking second differences.

    The matrix has two bands on each side of its diagonal, so time and memory grow with
    the months alone. Extended precision keeps long gaps, which are nearly free to bend, exact.
    """
    n = len(counts)
    main, near, far = np.asarray(counts, np.longdouble), np.zeros(n, np.longdouble), np.zeros(n, np.longdouble)
    main = main + stiffness * (np.convolve(np.ones(n - 2), [1, 4, 1]))
    near[1:] = stiffness * np.convolve(np.ones(n - 2), [-2, -2])
    far[2:] = stiffness
    x = np.array(right, np.longdouble)
    for i in range(1, n):
        if i > 1:
            across = far[i] / main[i - 2]
            near[i] -= far[i] * near[i - 1]
            main[i] -= far[i] * across
            x[i] -= across * x[i - 2]
            far[i] = across
        beside = near[i] / main[i - 1]
        main[i] -= near[i] * beside
        x[i] -= beside * x[i - 1]
        near[i] = beside
    x /= main[:, None]
    for i in range(n - 2, -1, -1):
        x[i] -= near[i + 1] * x[i + 1]
        if i + 2 < n:
            x[i] -= far[i + 2] * x[i + 2]
    return x


def trend_and_seasons(months: np.ndarray, logs: np.ndarray, stiffness: float = TREND_STIFFNESS) -> tuple[np.ndarray, np.ndarray]:
    """The smooth trend at each given month and twelve seasonal terms that add up to 0.

    Both together minimise the squared distance to ``logs`` plus ``stiffness`` times the squared
    second differences of the trend, which also runs through months without a value.
    """
    at = months - months[0]
    season = np.eye(12)[months % 12]
    span = int(at[-1]) + 1
    counts = np.bincount(at, minlength=span)
    known = np.zeros((span, 13))
    np.add.at(known, at, np.column_stack([season, logs - logs.mean()]))
    smooth = _solve_stiff(counts, known, stiffness)[at].astype(float)
    # With the trend that fits them best put in, the seasons solve twelve equations; a
    # constant could still move between trend and seasons, which the added ones forbid.
    rest = np.column_stack([season, logs - logs.mean()]) - smooth
    equations = season.T @ rest
    seasons = np.linalg.solve(equations[:, :12] + 1.0, equations[:, 12])
    return smooth[:, 12] - smooth[:, :12] @ seasons + logs.mean(), seasons


@F.pandas_udf(ArrayType(_FIT))
def _adjusted(months: pd.Series, logs: pd.Series) -> pd.Series:
    found = []
    for month, log in zip(months, logs):
        month = np.asarray(month)
        years_of = np.bincount(np.unique(month) % 12, minlength=12)
        if years_of.min() < 2:
            found.append(None)
            continue
        trend, seasons = trend_and_seasons(month, np.asarray(log))
        found.append([{"season": s, "trend": t} for s, t in zip(np.exp(seasons[month % 12]), np.exp(trend))])
    return pd.Series(found, dtype=object)


def seasonal_adjustment(latest: DataFrame) -> DataFrame:
    """Every latest value above 0 with its seasonal factor, trend and the value without the season.

    Groups that lack a calendar month in two different years keep their rows, with nulls.
    """
    fitted = by_series(latest).withColumn("fit", _adjusted("points.month", "points.log"))
    rows = fitted.select(*SERIES, "fit", F.posexplode("points").alias("at", "point"))
    factor = F.get(F.col("fit"), F.col("at"))
    return rows.select(
        *SERIES,
        "point.date",
        "point.value",
        factor["season"].alias("seasonal_factor"),
        factor["trend"].alias("trend"),
        (F.col("point.value").cast("double") / factor["season"]).alias("adjusted_value"),
    )


# --- forecasts ---------------------------------------------------------------


def line_with_seasons(months: np.ndarray, logs: np.ndarray, wanted: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Carry a straight line with a yearly pattern on to the ``wanted`` months.

    Months far off the line count less in every further round, so single wrong or revised
    values don't bend it. A calendar month that was never seen gets no seasonal term.
    """

    def terms(month: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(month)), (month - months[-1]) / 120.0, np.eye(12)[month % 12]])

    given, weight = terms(months), np.ones(len(months))
    for _ in range(rounds):
        fit = np.linalg.lstsq(given * weight[:, None], logs * weight, rcond=None)[0]
        off = np.abs(logs - given @ fit)
        usual = 1.5 * np.median(off) + 1e-9
        weight = 1 / np.hypot(1, off / usual)
    return terms(wanted) @ fit


@F.pandas_udf(ArrayType(DoubleType()))
def _carried_on(months: pd.Series, logs: pd.Series, wanted: pd.Series) -> pd.Series:
    return pd.Series([np.exp(line_with_seasons(np.asarray(m), np.asarray(v), np.asarray(w))) for m, v, w in zip(months, logs, wanted)], dtype=object)


def index_forecast(latest: DataFrame) -> DataFrame:
    """Twelve months ahead for every group, and how the same method would have done a year ago.

    ``backtest`` rows predict the group's last twelve calendar months from those before them;
    ``forecast`` rows predict the next twelve from all. Groups with fewer than ``MIN_HISTORY``
    earlier rows are left out.
    """
    last = F.element_at("points", -1)["month"]
    groups = by_series(latest).select(
        *SERIES,
        "points",
        F.filter("points", lambda p: p["month"] <= last - 12).alias("before"),
        F.filter("points", lambda p: p["month"] > last - 12).alias("tested"),
        F.sequence(last + 1, last + 12).alias("ahead"),
    ).where(F.size("before") >= MIN_HISTORY)
    predicted = groups.select(
        *SERIES,
        "tested",
        "ahead",
        _carried_on("before.month", "before.log", "tested.month").alias("backtest"),
        _carried_on("points.month", "points.log", "ahead").alias("forecast"),
    )
    value_type = latest.schema["value"].dataType
    rows = F.concat(
        F.transform("tested", lambda p, i: F.struct(p["date"].alias("date"), F.lit("backtest").alias("kind"), p["value"].alias("actual"), F.get("backtest", i).alias("predicted"))),
        F.transform("ahead", lambda m, i: F.struct(_first_day(m).alias("date"), F.lit("forecast").alias("kind"), F.lit(None).cast(value_type).alias("actual"), F.get("forecast", i).alias("predicted"))),
    )
    return predicted.select(*SERIES, F.inline(rows))
