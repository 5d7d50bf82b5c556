"""Text cleaning and number recognition as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, and every Unicode space
# separator (no-break space, em space, ideographic space, ...).
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# A plain decimal number, optionally signed, with an optional exponent.
# Underscores, hexadecimal, "NaN", "Infinity" and Java's "1d" suffix are
# deliberately not numbers here.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping case."""
    # Most labels begin and end with a visible ASCII character: a look at both spares the search.
    bare = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(bare, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def clean_label(c: Column) -> Column:
    """Strip Unicode white space and lower-case a label."""
    return F.lower(strip_space(c))


def is_integer_text(c: Column) -> Column:
    """True when the text is a base-10 integer that fits a 32-bit int."""
    return F.coalesce(
        c.rlike(_INTEGER) & c.try_cast("int").isNotNull(), F.lit(False)
    )


def is_number_text(c: Column) -> Column:
    """True when the text is a finite decimal number (exponent allowed)."""
    d = c.try_cast("double")
    return F.coalesce(
        c.rlike(_NUMBER) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))),
        F.lit(False),
    )


def finite_double(c: Column) -> Column:
    """The number a text holds as a double, or null when it is not a finite number."""
    return F.when(is_number_text(c), c.try_cast("double"))
