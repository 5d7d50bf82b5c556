"""Event validation rules, normalization and decoding on hand-built messages."""

from decimal import Decimal

from pyspark.sql import functions as F

from events_fixture import DROP, MESSAGE_DDL, event, message_rows
from pricetide.operators.normalize import normalize
from pricetide.operators.validation import classify_messages, quarantine, valid_events
from pricetide.sources.events import decode_events


def _messages(spark, payloads):
    return spark.createDataFrame(message_rows(payloads), MESSAGE_DDL)


def test_first_broken_rule_wins(spark):
    cases = [
        ('{"source": "bls", "value": 1', "bad_json"),
        ("[1, 2]", "bad_json"),
        (event() + event(), "bad_json"),
        (event() + "}", "bad_json"),
        (event() + "],[{}", "bad_json"),
        (event() + ", " + event(), "bad_json"),
        (f" {event(units='}{')}\n", None),
        (event(note={"more": {}}), None),
        (event(region=None), "missing_field"),
        (event(units=DROP), "missing_field"),
        (event(source=" BLS "), "bad_source"),
        (event(source="oecd", date="2019-02-30"), "bad_source"),
        (event(date="2019-02-30"), "bad_date"),
        (event(date="2019-13-01"), "bad_date"),
        (event(value="abc"), "bad_number"),
        (event(value="NaN"), "bad_number"),
        (event(value=""), "bad_number"),
        (event(year="20x4"), "bad_number"),
        (event(value=100000000), "out_of_range"),
        (event(value=99999999.99995), "out_of_range"),
        (event(category="c" * 101), "too_long"),
        (event(date="2024-1-5"), None),
        (event(year="2024", value="1.5"), None),
        (event(value=0), None),
    ]
    df = _messages(spark, [p for p, _ in cases])
    rejected = {r.kafka_offset: r.reason for r in quarantine(df).collect()}
    for i, (_, reason) in enumerate(cases):
        assert rejected.get(i) == reason, (i, cases[i])


def test_redeliveries_count_once(spark):
    rows = message_rows([event(value="abc")]) * 3
    from events_fixture import MESSAGE_DDL as ddl

    assert quarantine(spark.createDataFrame(rows, ddl)).count() == 1


def test_normalize_cleans_and_rounds(spark):
    df = _messages(spark, [event(region="\t US \n", units=" Points ", date="2024-1-5", value=100.00005)])
    row = normalize(valid_events(df)).first()
    assert (row.region, row.units, str(row.date), row.value) == ("us", "points", "2024-01-05", Decimal("100.0001"))
    assert row.year == 2024 and row.month == 1


def test_decode_keeps_text_untrimmed(spark):
    df = _messages(spark, [event(region=" us ", year="2024"), "not json"])
    rows = decode_events(df).collect()
    assert len(rows) == 1
    assert rows[0].region == " us " and rows[0].year == "2024" and float(rows[0].value) == 100.0


def test_text_behind_a_value_is_not_part_of_it(spark):
    rows = message_rows([event() + " junk", event(date="2024-01-01\n"), event(value="1.5\n"), event() + "\n"])
    found = {r.kafka_offset: r.reason for r in classify_messages(spark.createDataFrame(rows, MESSAGE_DDL)).collect()}
    assert found == {0: "bad_json", 1: "bad_date", 2: "bad_number", 3: None}
