"""Column expressions shared by the batch and streaming jobs."""

from pricetide.functions.text import (
    clean_label,
    strip_space,
    is_integer_text,
    is_number_text,
    finite_double,
)
from pricetide.functions.dates import is_calendar_date, parse_ymd, month_start_text
from pricetide.functions.exact import (
    scaled_units,
    round_ratio,
    units_to_decimal,
    pct_change_units,
    mean_units,
)
from pricetide.functions.hashing import record_hash

__all__ = [
    "clean_label",
    "strip_space",
    "is_integer_text",
    "is_number_text",
    "finite_double",
    "is_calendar_date",
    "parse_ymd",
    "month_start_text",
    "scaled_units",
    "round_ratio",
    "units_to_decimal",
    "pct_change_units",
    "mean_units",
    "record_hash",
]
