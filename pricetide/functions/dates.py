"""Calendar-date recognition without exceptions, so ANSI mode can stay on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with a four-digit year from 1 on and one- or two-digit month and day.
_YMD = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_calendar_date(c: Column) -> Column:
    """True when the text is a real date written yyyy-m-d (parts may be unpadded)."""
    return F.coalesce(c.rlike(_YMD) & c.try_cast("date").isNotNull(), F.lit(False))


def parse_ymd(c: Column) -> Column:
    """The date a yyyy-m-d text stands for, or null when it is not a real date."""
    return F.when(c.rlike(_YMD), c.try_cast("date"))


def month_start_text(year: Column, month: Column) -> Column:
    """First-of-month date as zero-padded ``yyyy-MM-01`` text."""
    return F.format_string("%04d-%02d-01", year, month)
