"""Whole jobs over a small table folder with known answers (all rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from events_fixture import HISTORY_DDL, MESSAGE_DDL, event, message_rows
from pricetide.operators import validation
from pricetide.operators.quality import ConstraintViolation, constraint_violations
from pricetide.operators.validation import InvalidEventError
from pricetide.plans import history_jobs

STORED = (0, "bls", "LONG.GOODS", "invented_goods_index", "invented_goods", "us", dt.date(2024, 1, 1), 2024, 1, Decimal(90), "index", "monthly", "a" * 64, dt.datetime(2024, 2, 1))
# A revision, a new month, a date that does not exist, and another new month.
SENT = [event(value=100.0), event(date="2024-02-01", month=2, value=101.0), event(date="2024-02-30", month=2), event(date="2024-03-01", month=3, value=120.0)]


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([STORED], HISTORY_DDL).write.parquet(f"{scratch}/observations_stored.parquet")
    # Two part files, later messages first, one of them delivered twice.
    rows = message_rows(SENT)
    spark.createDataFrame([*rows[::-1], rows[1]], MESSAGE_DDL).repartition(2).write.parquet(f"{scratch}/price_events.parquet")
    return scratch


def _values(table):
    return sorted(float(r.value) for r in table.select("value").collect())


def test_strict_load_keeps_what_came_before_the_first_bad_message(spark, folder):
    assert _values(history_jobs.strict_event_load(spark, folder)) == [90, 100, 101]
    assert _values(history_jobs.observation_upsert(spark, folder)) == [90, 100, 101, 120]
    with pytest.raises(InvalidEventError, match="'kafka_offset': 2.*bad_date"):
        history_jobs.strict_event_load(spark, folder, raise_on_reject=True)


def test_revision_impact_shows_changed_and_new_points(spark, folder):
    rows = history_jobs.revision_impact(spark, folder).orderBy("date").collect()
    assert [(r.date.month, r.value_before, r.value_after) for r in rows] == [(1, 90, 100), (2, None, 101), (3, None, 120)]


def test_latest_snapshot_has_the_last_month_of_each_series(spark, folder):
    (row,) = history_jobs.series_latest_snapshot(spark, folder).collect()
    assert (row.last_date, row.last_value, row.last_pct_change_12m) == (dt.date(2024, 3, 1), 120, None)


def test_constraint_check_counts_each_broken_rule(spark):
    table = spark.createDataFrame([STORED, STORED, (1, *STORED[1:10], None, "monthly", "b" * 64, STORED[-1])], HISTORY_DDL)
    found = {r.rule: r.violations for r in constraint_violations(table).collect()}
    assert found == {"null_field": 1, "duplicate_record_hash": 1, "duplicate_ingest_seq": 1}
    with pytest.raises(ConstraintViolation):
        constraint_violations(table, strict=True)


CATALOG = [("invented_goods", " Goods ", "invented_goods_index", "LONG.GOODS", None), ("empty", "Empty", "no_such_index", None, "WIDE.NONE")]


@pytest.fixture
def with_catalog(spark, folder):
    spark.createDataFrame(CATALOG, "category string, label string, normalized_series string, bls_series_id string, imf_series_id string").write.parquet(f"{folder}/series_catalog.parquet")
    return folder


def test_publish_lag_reads_every_offset(spark, scratch):
    # The broker's time is 12:00:05 and one second more for each message.
    stamps = ["2024-02-15T12:00Z", "2024-02-15T14:00:00+0200", "2024-02-15T12:00:00.5+00", "2024-02-15T07:00:00-05:00", "2024-02-15T12:00:00", "soon"]
    spark.createDataFrame(message_rows([event(ingested_at=s) for s in stamps]), MESSAGE_DDL).write.parquet(f"{scratch}/price_events.parquet")
    assert [tuple(r) for r in history_jobs.publish_lag_stats(spark, scratch).collect()] == [("prices.raw.bls", 4, 5.0, 8.0, 6.375)]


def _count_parses(monkeypatch):
    parses, parse = [], validation.with_payload_fields
    monkeypatch.setattr(validation, "with_payload_fields", lambda messages: parses.append(1) or parse(messages))
    return parses


CATALOG_DDL = "category string, label string, normalized_series string, bls_series_id string, imf_series_id string"


def test_quarantine_replay_parses_the_messages_once(spark, folder, monkeypatch):
    spark.createDataFrame([("invented_goods", "Invented goods", "invented_goods_index", "LONG.GOODS", None)], CATALOG_DDL).write.parquet(f"{folder}/series_catalog.parquet")
    parses = _count_parses(monkeypatch)
    assert _values(history_jobs.quarantine_replay(spark, folder)) == [90, 100, 101, 120]
    assert len(parses) == 1


def test_replay_classes_are_compared_without_parsing_again(spark, folder):
    classes = history_jobs.replay_classification(spark, folder)
    assert not [f for f in classes.inputFiles() if "price_events" in f]
    assert sorted((r.kafka_offset, r["class"]) for r in classes.collect()) == [(0, "revision"), (1, "new_point"), (3, "new_point")]
