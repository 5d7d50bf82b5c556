"""Version merging, latest revision, metrics and top-period ranking on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from events_fixture import HISTORY_DDL, MESSAGE_DDL, event, message_rows
from pricetide.operators import history as hist
from pricetide.operators import metrics as met
from pricetide.operators.normalize import as_observations, history_bounds, normalize, stamp
from pricetide.operators.validation import valid_events


def _apply(spark, stored, payload_batches):
    """Apply message batches one after another, as separate loads would."""
    offset = 0
    obs = stored
    for payloads in payload_batches:
        msgs = spark.createDataFrame(message_rows(payloads, start_offset=offset), MESSAGE_DDL)
        offset += len(payloads)
        base, not_before = history_bounds(stored)
        obs = hist.upsert(obs, as_observations(stamp(normalize(valid_events(msgs)), base, not_before)))
    return obs


REPLAYS = [
    event(value=100.0),
    event(value=100.0, units=" Points "),
    event(value=101.5),
    event(value=100.0),
    event(value=100.00001),
]


def test_replays_and_revisions(spark):
    stored = spark.createDataFrame([], HISTORY_DDL)
    one = _apply(spark, stored, [REPLAYS])
    five = _apply(spark, stored, [[p] for p in REPLAYS])
    for obs in (one, five):
        rows = {r.value: r for r in obs.collect()}
        assert obs.count() == 3
        assert rows[Decimal("100.0000")].units in ("points", "index")
        latest = hist.latest_revision(obs).first()
        assert latest.value == Decimal("100.0000")
    # Identity from the first arrival, last-wins fields from the last one.
    a = {r.record_hash: (r.ingest_seq, r.units) for r in one.collect()}
    b = {r.record_hash: (r.ingest_seq, r.units) for r in five.collect()}
    assert a == b


def test_old_value_does_not_become_latest_again(spark):
    stored = spark.createDataFrame([], HISTORY_DDL)
    obs = _apply(spark, stored, [REPLAYS[:4]])
    assert hist.latest_revision(obs).first().value == Decimal("101.5000")


def _latest_rows(spark):
    rows = []
    start = dt.date(2023, 1, 1)

    def month(i):
        return dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)

    for i in range(14):
        rows.append(("invented_goods_index", "bls", month(i), Decimal(100 + i)))
    for i in range(15):
        if month(i) != dt.date(2023, 6, 1):
            rows.append(("invented_goods_index", "imf", month(i), Decimal(200 + 2 * i)))
    for i, v in enumerate(["160", "160.002", "0", "50"]):
        rows.append(("invented_education_index", "bls", month(i), Decimal(v)))
    return spark.createDataFrame(rows, "normalized_series string, source string, date date, value decimal(12,4)")


def test_metrics_fixture(spark):
    m = {(r.normalized_series, r.source, str(r.date)[:7]): r for r in met.derive_metrics(_latest_rows(spark)).collect()}
    assert len(m) == 32

    def check(key, p1, p12, avg):
        r = m[key]
        exp = [None if x is None else Decimal(x) for x in (p1, p12, avg)]
        assert [r.pct_change_1m, r.pct_change_12m, r.rolling_avg_3m] == exp, key

    check(("invented_goods_index", "bls", "2023-01"), None, None, "100.0000")
    check(("invented_goods_index", "bls", "2023-02"), "1.0000", None, "100.5000")
    check(("invented_goods_index", "bls", "2024-01"), "0.9009", "12.0000", "111.0000")
    check(("invented_goods_index", "bls", "2024-02"), "0.8929", "11.8812", "112.0000")
    check(("invented_goods_index", "imf", "2023-07"), "1.9231", None, "208.6667")
    check(("invented_goods_index", "imf", "2024-01"), "0.9009", None, "222.0000")
    check(("invented_goods_index", "imf", "2024-02"), "0.8929", "13.0000", "224.0000")
    check(("invented_goods_index", "imf", "2024-03"), "0.8850", "12.8713", "226.0000")
    check(("invented_education_index", "bls", "2023-02"), "0.0013", None, "160.0010")
    check(("invented_education_index", "bls", "2023-03"), "-100.0000", None, "106.6673")
    check(("invented_education_index", "bls", "2023-04"), None, None, "70.0007")


def _catalog(spark):
    return spark.createDataFrame(
        [("invented_goods", "All items", "invented_goods_index", "LONG.GOODS", "WIDE.GOODS"),
         ("education", "Education", "invented_education_index", "LONG.BOOKS", None)],
        "category string, label string, normalized_series string, bls_series_id string, imf_series_id string",
    )


def test_gaps_and_rebase(spark):
    latest = _latest_rows(spark)
    gaps = {(r.normalized_series, r.source): r for r in met.month_coverage_gaps(latest).collect()}
    g = gaps[("invented_goods_index", "imf")]
    assert (g.months_present, g.months_missing, g.yoy_shifted_rows) == (14, 1, 2)
    rebased = met.rebase_index(latest, 2023)
    first = rebased.where((F.col("source") == "bls") & (F.col("normalized_series") == "invented_goods_index")).orderBy("date").first()
    # 2023 mean of 100..111 is 105.5, so 100 rebases to 100 / 105.5 * 100.
    assert first.rebased == Decimal("94.7867")
    no_base = met.rebase_index(latest, 1999).where(F.col("rebased").isNotNull()).count()
    assert no_base == 0


def _brute_force_classes(payload_values):
    """Classes by a plain replay over (hash key, point, four-place value) in arrival order."""
    seen_hash, seen_point, seen_value, out = set(), set(), set(), []
    for point, six, four in payload_values:
        if six in seen_hash:
            out.append("repeat")
        elif point not in seen_point:
            out.append("new_point")
        elif (point, four) in seen_value:
            out.append("sub_4dp")
        else:
            out.append("revision")
        seen_hash.add(six)
        seen_point.add(point)
        seen_value.add((point, four))
    return out


def test_replay_classes_match_brute_force(spark):
    values = [100.0, 100.0, 101.5, 100.0, 100.00001, 100.00004, 99.0]
    dates = ["2024-01-01"] * 5 + ["2024-02-01", "2024-01-01"]
    payloads = [event(value=v, date=d) for v, d in zip(values, dates)]
    msgs = spark.createDataFrame(message_rows(payloads), MESSAGE_DDL)
    stored = spark.createDataFrame([], HISTORY_DDL)
    stamped = stamp(normalize(valid_events(msgs)), 0)
    got = {r.kafka_offset: r["class"] for r in hist.replay_classes(stored, stamped).collect()}
    expected = _brute_force_classes(
        [(d, f"{v:.6f}", round(v * 10000)) for v, d in zip(values, dates)]
    )
    assert [got[i] for i in range(len(values))] == expected
