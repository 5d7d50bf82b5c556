"""Record identity hash of a normalized observation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_hash(
    source: Column,
    source_series_id: Column,
    normalized_series: Column,
    date: Column,
    value_double: Column,
) -> Column:
    """Lower-case hex SHA-256 of ``source|series_id|normalized_series|yyyy-MM-dd|v``.

    ``v`` is the double value written with six decimals, so two values that
    agree to four places but not to six (``100.0`` and ``100.00001``) are
    distinct versions. All five inputs must be non-null; the caller checks
    that, since ``concat_ws`` would silently skip a null.
    """
    text = F.concat_ws(
        "|",
        source,
        source_series_id,
        normalized_series,
        date.cast("string"),
        F.format_string("%.6f", value_double),
    )
    return F.sha2(text, 256)
