"""Core inflation, seasons, forecasts, constant prices and load reconciliation (all rows made up for the tests)."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from pricetide.operators import price_level, reconciliation, seasonality

CATALOG_DDL = "category string, normalized_series string"
METRIC_DDL = "source string, date date, normalized_series string, pct_change_12m decimal(12,4)"
LATEST_DDL = "normalized_series string, source string, date date, value decimal(12,4)"
JANUARY = dt.date(2024, 1, 1)


def _month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


@pytest.mark.parametrize("n", [1, 2, 12, 13, 26, 51])
def test_core_inflation_against_sorted_lists(spark, n):
    draw = random.Random(n)
    changes = [Decimal(draw.randint(-30, 60)) / 10 for _ in range(n)]
    names = [f"s{i}" for i in range(n)]
    catalog = [("headline", "all")] + [(f"{s}{copy}", s) for s in names for copy in "ab"]
    rows = [("bls", JANUARY, s, c) for s, c in zip(names, changes)]
    rows += [("bls", JANUARY, "all", Decimal(99)), ("bls", JANUARY, "unlisted", Decimal(99)), ("imf", JANUARY, "all", Decimal(5)), ("imf", JANUARY, "s0", None)]
    found = price_level.core_inflation(spark.createDataFrame(rows, METRIC_DDL), spark.createDataFrame(catalog, CATALOG_DDL), "headline").collect()
    cut = 8 * n // 100
    inner = sorted(changes)[cut : n - cut]
    (row,) = found  # a month with nothing but the headline is left out
    assert (row.source, row.series_count, row.headline_12m) == ("bls", n, 99)
    assert row.median_12m == pytest.approx(float(statistics.median(changes)))
    assert row.trimmed_mean_12m == pytest.approx(float(sum(inner) / len(inner)))
    assert row.rising_share == pytest.approx(sum(c > 0 for c in changes) / n)


def test_orders_take_the_last_level_known_by_their_day(spark):
    index = [(dt.date(2020, 3, 1), 50), (dt.date(2020, 4, 1), 0), (dt.date(2022, 2, 1), 80), (dt.date(2022, 3, 1), 100)]
    days = [None, (2020, 2, 29), (2020, 3, 1), (2021, 7, 9), (2022, 1, 31, 23, 59), (2022, 2, 1), (2022, 3, 1), (2030, 1, 1)]
    orders = [(i, 10.1, dt.datetime(*day) if day else None) for i, day in enumerate(days)] + [(8, None, dt.datetime(2022, 2, 1)), (7, 10.1, dt.datetime(2030, 1, 1))]
    priced = price_level.in_constant_prices(
        spark.createDataFrame(orders, "id int, total double, day timestamp"),
        spark.createDataFrame([("all", "bls", d, Decimal(v)) for d, v in index], LATEST_DDL), "total", "day",
    )
    found = sorted(((r.id, r.index_date, r.constant_price) for r in priced.collect()), key=str)
    first, second, last = index[0][0], index[2][0], index[3][0]
    assert found == [
        (0, None, None), (1, None, None), (2, first, 20.2), (3, first, 20.2), (4, first, 20.2), (5, second, 10.1 * 1.25),
        (6, last, 10.1), (7, last, 10.1), (7, last, 10.1), (8, second, None),
    ]


def test_no_index_leaves_every_order_without_a_price(spark):
    orders = spark.createDataFrame([(1, 5.0, JANUARY)], "id int, total double, day date")
    assert [tuple(r) for r in price_level.in_constant_prices(orders, spark.createDataFrame([], LATEST_DDL), "total", "day").collect()] == [(1, 5.0, JANUARY, None, None)]


def _least_squares(months, logs):
    """Trend and seasons from the written-out equations, one for each value and each bend."""
    span = months[-1] - months[0] + 1
    values = np.zeros((len(months), span + 12))
    values[np.arange(len(months)), months - months[0]] = 1
    values[np.arange(len(months)), span + months % 12] = 1
    bends = np.zeros((span - 2, span + 12))
    for i in range(span - 2):
        bends[i, i : i + 3] = 120, -240, 120
    balance = np.r_[np.zeros(span), np.ones(12)]
    found = np.linalg.lstsq(np.vstack([values, bends, balance]), np.r_[logs, np.zeros(span - 1)], rcond=None)[0]
    return found[months - months[0]], found[span:]


@pytest.mark.parametrize("gap", [0, 7, 150])
def test_trend_and_seasons_solve_the_least_squares(gap):
    draw = np.random.default_rng(gap)
    months = np.r_[24005:24045, 24045 + gap : 24090 + gap]
    months = months[draw.random(len(months)) < 0.9]
    logs = 5 + months % 12 / 50 + draw.normal(0, 0.1, len(months)).cumsum()
    trend, seasons = seasonality.trend_and_seasons(months, logs)
    wanted_trend, wanted_seasons = _least_squares(months, logs)
    assert seasons.sum() == pytest.approx(0, abs=1e-9)
    assert np.allclose(trend, wanted_trend, atol=1e-7) and np.allclose(seasons, wanted_seasons, atol=1e-7)


def _seasonal(name, months, swing=0.05, factor=1.0):
    return [(name, "bls", _month(m), Decimal(f"{factor * np.exp(4 + m % 240 * 0.002 + swing * np.cos(m * np.pi / 6)):.4f}")) for m in months]


def test_seasonal_adjustment_keeps_rows_and_levels_the_year(spark):
    months = [m for m in range(24000, 24060) if m % 7]
    rows = _seasonal("long", months) + _seasonal("tenfold", months, factor=10) + _seasonal("short", range(24000, 24023)) + [("long", "bls", _month(24070), Decimal(0))]
    found = seasonality.seasonal_adjustment(spark.createDataFrame(rows, LATEST_DDL)).collect()
    of = {name: sorted((r for r in found if r.normalized_series == name), key=lambda r: r.date) for name in ("long", "tenfold", "short")}
    assert [len(of[name]) for name in of] == [len(months), len(months), 23]
    assert all(r.seasonal_factor is None and r.trend is None and r.adjusted_value is None for r in of["short"])
    for row, tenfold, month in zip(of["long"], of["tenfold"], months):
        assert row.seasonal_factor == pytest.approx(np.exp(0.05 * np.cos(month * np.pi / 6)), abs=1e-3)
        assert row.adjusted_value == pytest.approx(float(row.value) / row.seasonal_factor) == pytest.approx(row.trend, rel=1e-3)
        assert tenfold.seasonal_factor == pytest.approx(row.seasonal_factor, abs=1e-5)


def test_forecasts_look_at_nothing_from_the_year_they_are_tested_on(spark):
    months = [m for m in range(24000, 24060) if m % 11]
    rows = _seasonal("steady", months)
    rows[20] = (*rows[20][:3], Decimal(900))  # one wrong value
    shaken = [("shaken", *r[1:3], r[3] * (3 if r[2] >= _month(24048) else 1)) for r in rows]
    short = [("short", *r[1:]) for r in rows if r[2] >= _month(24010)]
    found = seasonality.index_forecast(spark.createDataFrame(rows + shaken + short, LATEST_DDL)).collect()
    predicted = {(r.normalized_series, r.kind, r.date): r for r in found}
    tested, ahead = [_month(m) for m in months if m >= 24048], [_month(m) for m in range(24060, 24072)]
    assert len(found) == len(predicted)
    assert set(predicted) == {(name, kind, day) for name in ("steady", "shaken") for kind, days in (("backtest", tested), ("forecast", ahead)) for day in days}
    actual = {r[2]: r[3] for r in rows + _seasonal("steady", range(24060, 24072))}
    for (name, kind, day), row in predicted.items():
        assert row.actual == (None if kind == "forecast" else actual[day] * (3 if name == "shaken" else 1))
        if name == "steady" or kind == "backtest":
            assert row.predicted == pytest.approx(float(actual[day]), rel=1e-3)


def test_every_file_event_is_reconciled(spark):
    stored = [("a", 100, 1), ("a", 110, 2), ("b", 5, 3), ("b", 7, 4), ("b", 5, 5)]
    observations = spark.createDataFrame(
        [("bls", name, JANUARY, Decimal(v), dt.datetime(2024, 2, 1), seq) for name, v, seq in stored],
        "source string, normalized_series string, date date, value decimal(12,4), created_at timestamp, ingest_seq bigint",
    )
    sent = [("a", 110.00001), ("a", 100.0), ("a", 100.0), ("a", 100.5), (" B ", 5.0), ("b", 7.0), ("c", 1.0), ("a", 1e12)]
    events = spark.createDataFrame(
        [("cu.data", i, "bls", "ID", name, "2024-01-01", v) for i, (name, v) in enumerate(sent)],
        "file_name string, line_no int, source string, source_series_id string, normalized_series string, date string, value double",
    )
    found = reconciliation.reconcile(events, reconciliation.stored_values(observations)).orderBy("line_no").collect()
    assert [r.status for r in found] == ["current", "superseded", "superseded", "different", "current", "superseded", "missing", "different"]
    assert [r.history_value for r in found] == [110, 110, 110, 110, 5, 5, None, 110]
