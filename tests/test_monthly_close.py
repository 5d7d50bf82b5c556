"""Months closed one by one, against a full rebuild after each."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from events_fixture import HISTORY_DDL, MESSAGE_DDL, event
from pricetide.operators import history as hist
from pricetide.operators.metrics import METRIC_COLUMNS, derive_metrics
from pricetide.operators.validation import valid_events
from pricetide.plans import closing

MONTHS = [dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 10), dt.datetime(2024, 5, 2)]


@pytest.fixture(scope="module")
def messages(spark):
    """Made-up events: new points, gaps, revisions, values that come back, repeats with other units, a redelivery; offsets against the order of the months."""
    draw = random.Random(3)
    rows = []
    for k, published in enumerate(MONTHS):
        for i in range(60):
            year, month = 2020 + draw.randint(0, 1), draw.randint(1, 12)
            changes = {"date": f"{year}-{month}-1", "year": year, "month": month, "value": draw.choice([100.0, 101.5, 99.25]), "units": draw.choice(["index", "points"]), "normalized_series": f"s{draw.randint(0, 2)}"}
            rows.append(("prices.raw.bls", 0, 1000 * (9 - k) + i, "k", event(**changes), published))
    return spark.createDataFrame([*rows, rows[0], ("prices.raw.bls", 0, 1, "k", "{}", MONTHS[1])], MESSAGE_DDL)


def tables(closed):
    versions, points = closed.observations(), closed.points()
    latest = hist.latest_revision(versions)
    assert sorted(points.select(*hist.LATEST_COLUMNS).collect()) == sorted(latest.collect())
    metrics = {tuple(r[:3]): tuple(r[3:]) for r in derive_metrics(latest).collect()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in points.select(*METRIC_COLUMNS).collect()} == metrics
    return {r.record_hash: tuple(r) for r in versions.drop("created_at").collect()}, {(r.date, r.normalized_series, r.source): r.value for r in latest.collect()}, metrics


@pytest.mark.parametrize("fold_share", [0.5, 1e9])
def test_every_close_equals_a_rebuild(spark, scratch, messages, fold_share):
    none = spark.createDataFrame([], HISTORY_DDL)
    before, want = ({}, {}, {}), []
    for published in MONTHS:
        upto = messages.where(F.col("published_at") <= published)
        closed = closing.close_months(spark, f"{scratch}/books", none, valid_events(upto), fold_share=fold_share)
        now = tables(closed)
        # Closing again what is closed changes nothing.
        events = upto.where(F.date_trunc("month", "published_at") == F.lit(published.replace(day=1, hour=0, minute=0, second=0))).where("payload <> '{}'").select("kafka_offset").distinct().count()
        changed = sum(now[1][p] != value for p, value in before[1].items())
        want.append((published.date().replace(day=1), events, len(now[0]) - len(before[0]), len(now[1]) - len(before[1]), changed, sum(before[2].get(p) != m for p, m in now[2].items())))
        # Identity, and with it the order of arrival, never changes.
        assert all(now[0][h][:8] == row[:8] for h, row in before[0].items())
        before = now
    want.insert(2, (dt.date(2024, 3, 1), 0, 0, 0, 0, 0))
    assert sorted(map(tuple, closed.report().collect())) == want


def test_untouched_folders_and_the_base_stay(spark, scratch, messages):
    none = spark.createDataFrame([], HISTORY_DDL)
    first = closing.close_months(spark, f"{scratch}/c", none, valid_events(messages.where(F.col("published_at") < MONTHS[2])))
    files = set(first.points().inputFiles())
    late = messages.where((F.col("published_at") < MONTHS[2]) | F.col("payload").contains('"s1"'))
    second = closing.close_months(spark, f"{scratch}/c", none, valid_events(late))
    untouched = first.points().where("normalized_series <> 's1'").select(F.input_file_name()).distinct().count()
    assert untouched and len(files & set(second.points().inputFiles())) >= 1

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    base = second._base(second._state().base)
    plan = messages.select(F.col("msg_key").alias("record_hash")).join(base.select("record_hash", "value"), "record_hash", "left")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_a_close_shuffles_points_and_versions_once(spark, scratch, messages):
    closed = closing.close_months(spark, f"{scratch}/d", spark.createDataFrame([], HISTORY_DDL), valid_events(messages))
    parts = closed._state().points
    changed = closed._changed_points(closed._table("points", parts), parts[-1])
    # The month's versions were shuffled when they were laid into the buckets; stored points never are.
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 0 and "Bucketed: true" in plan


def test_a_close_writes_only_changed_points(spark, scratch, messages):
    none = spark.createDataFrame([], HISTORY_DDL)
    first = closing.close_months(spark, f"{scratch}/e", none, valid_events(messages.where(F.col("published_at") < MONTHS[2])), fold_share=1e9)
    one = messages.where(F.col("published_at") == MONTHS[2]).limit(1)
    second = closing.close_months(spark, f"{scratch}/e", none, valid_events(one), fold_share=1e9)
    part = second._state().points[-1]
    # A value reaches its own row and those one, two and twelve rows later.
    assert part not in first._state().points[:-1] and 1 <= second._table("points", [part]).count() <= 4
