"""Late arrivals, both publishers side by side, and series the catalog lacks (all rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from events_fixture import DROP, HISTORY_DDL, MESSAGE_DDL, event
from pricetide.operators import publishers, vintages
from pricetide.plans import history_jobs

CATALOG_DDL = "category string, label string, normalized_series string, bls_series_id string, imf_series_id string"
CATALOG = [("invented_goods", " Goods ", "invented_goods_index", "LONG.GOODS", "WIDE.GOODS"), ("twin_a", "A", "twin_a", "LONG.TWIN", None), ("twin_b", "B", "twin_b", "LONG.TWIN", None)]
ARRIVAL_DDL = "record_hash string, source string, normalized_series string, date date, value decimal(12,4), ingest_seq bigint, arrived_at timestamp"


def _arrival(name, month, value, seq, arrived):
    return (name, "bls", "goods", dt.date(2024, month, 1), Decimal(value), seq, dt.datetime(*arrived))


# "b" revises January and comes late, though its place is before "c"; "a" is sent once more at the end.
ARRIVALS = [
    _arrival("a", 1, 100, 0, (2024, 2, 1)),
    _arrival("b", 1, 90, 1, (2024, 7, 1)),
    _arrival("c", 1, 95, 2, (2024, 3, 31, 23)),
    _arrival("a", 1, 100, 3, (2024, 8, 1)),
    _arrival("d", 2, 110, 4, (2024, 8, 1)),
]


def test_revisions_are_counted_by_months_of_delay(spark):
    rows = vintages.revision_lag_profile(spark.createDataFrame(ARRIVALS, ARRIVAL_DDL)).orderBy("lag_months").collect()
    assert [tuple(r) for r in rows] == [("bls", 2, 1, 0.5), ("bls", 6, 1, 1.0)]


def test_a_vintage_looks_only_at_the_last_thirteen_months(spark):
    # Made-up series: 40 months in an order of arrival of their own, one in each of 40 quarters.
    months = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in (17 * k % 40 for k in range(40))]
    arrived = [dt.datetime(2010 + k // 4, k % 4 * 3 + 2, 1) for k in range(40)]
    rows = [(f"h{k}", "bls", "s", month, Decimal(100 + 3 * k), k, arrived[k]) for k, month in enumerate(months)]
    merged = vintages.by_first_vintage(spark.createDataFrame(rows, ARRIVAL_DDL))
    last = F.lit(dt.date(2020, 1, 1))
    assert vintages.seen_versions(merged, last).groupBy("vintage").count().agg(F.max("count")).first()[0] == 13
    found = vintages.vintage_snapshots(merged, last).orderBy("vintage").collect()
    assert len(found) == 40
    for k, row in enumerate(found):
        known = sorted((month, value) for _, _, _, month, value, _, _ in rows[: k + 1])
        change = None if k < 12 else round(100 * (known[-1][1] / known[-13][1] - 1), 4)
        assert (row.last_date, row.last_value, row.last_pct_change_12m) == (*known[-1], change)


def test_each_vintage_knows_only_what_had_arrived(spark):
    merged = vintages.by_first_vintage(spark.createDataFrame(ARRIVALS, ARRIVAL_DDL))
    rows = vintages.vintage_snapshots(merged, F.lit(dt.date(2024, 10, 1))).orderBy("vintage").collect()
    # An arrival at the very start of a quarter belongs to the next vintage.
    assert [(r.vintage.month, r.last_date.month, r.last_value) for r in rows] == [(4, 1, 95), (7, 1, 95), (10, 2, 110)]


@pytest.mark.parametrize(
    "bls, imf, third",
    [
        ({1: 10, 2: 20}, {2: 40, 3: 60}, 30.0),  # brought to half its level
        ({}, {3: 60}, 60.0),
        ({1: 10}, {3: 60}, None),  # no month in common
        ({2: 10}, {2: 0, 3: 60}, None),
    ],
)
def test_spliced_index_brings_one_publisher_to_the_level_of_the_other(spark, bls, imf, third):
    rows = [(source, "goods", dt.date(2024, m, 1), Decimal(v)) for source, values in (("bls", bls), ("imf", imf)) for m, v in values.items()]
    found = {r.date.month: (r.origin, r.value) for r in publishers.spliced_index(spark.createDataFrame(rows, "source string, normalized_series string, date date, value decimal(12,4)")).collect()}
    assert found == {m: ("bls", float(v)) for m, v in bls.items()} | {3: ("imf", third)}


def _folder(spark, scratch, payloads):
    spark.createDataFrame(CATALOG, CATALOG_DDL).write.parquet(f"{scratch}/series_catalog.parquet")
    spark.createDataFrame([], HISTORY_DDL).write.parquet(f"{scratch}/observations_stored.parquet")
    sent = [("prices.raw.bls", 0, i, "k", p, dt.datetime(2024, 2, 15)) for i, p in enumerate(payloads)]
    spark.createDataFrame(sent, MESSAGE_DDL).write.parquet(f"{scratch}/price_events.parquet")
    return scratch


def test_replay_loads_messages_that_pass_under_the_catalog(spark, scratch):
    folder = _folder(spark, scratch, [
        event(source=" BLS ", category=DROP, normalized_series=None, value=101.0),  # cleaned and looked up
        event(value=100.0),
        event(source_series_id="LONG.TWIN", category=DROP),  # two catalog rows have this id
        event(source="Oecd"),
        "{",
    ])
    rows = history_jobs.quarantine_replay(spark, folder).orderBy("ingest_seq").collect()
    assert [(r.value, r.source, r.category, r.normalized_series) for r in rows] == [(v, "bls", "invented_goods", "invented_goods_index") for v in (100, 101)]


def test_matrix_export_keeps_spaces_and_leaves_nulls_empty(spark, scratch):
    folder = _folder(spark, scratch, [event(value=100.0)])
    (row,) = history_jobs.series_month_matrix(spark, folder, f"{scratch}/csv").collect()
    assert (row.label, row.bls_value, row.imf_value) == (" Goods ", 100, None)
    assert [r.value for r in spark.read.text(f"{scratch}/csv").collect()][1] == "invented_goods, Goods ,invented_goods_index,2024-01-01,100.0000,,,"
