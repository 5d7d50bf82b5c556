"""Small hand-built messages for the event tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

BASE = {
    "source": "bls", "source_series_id": "LONG.GOODS", "date": "2024-01-01", "year": 2024, "month": 1,
    "value": 100.0, "category": "invented_goods", "region": "us", "units": "index",
    "normalized_series": "invented_goods_index", "frequency": "monthly", "ingested_at": "2024-02-15T12:00:00+00:00",
}


def event(**changes):
    e = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            e.pop(k)
        else:
            e[k] = v
    return json.dumps(e)


_DROP = object()
DROP = _DROP


def message_rows(payloads, topic="prices.raw.bls", start_offset=0):
    t0 = dt.datetime(2024, 2, 15, 12, 0, 5)
    return [
        (topic, 0, start_offset + i, f"k{i}", p, t0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)
    ]


MESSAGE_DDL = (
    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, payload string, published_at timestamp"
)

HISTORY_DDL = (
    "ingest_seq bigint, source string, source_series_id string, normalized_series string, category string, "
    "region string, date date, year int, month int, value decimal(12,4), units string, frequency string, "
    "record_hash string, created_at timestamp"
)
