"""Exact decimal arithmetic for the inflation metrics.

Index values are ``decimal(12,4)``. Every derived metric is defined as an
exact fraction rounded once to four places, half away from zero. Spark's
decimal division keeps a limited scale and ``avg`` rounds an intermediate
``decimal(16,8)``, either of which can flip the last digit. So values are
carried as integer ten-thousandths ("units") and each metric is one integer
division with explicit half-away-from-zero rounding, all on
``decimal(38,0)`` so nothing overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

D38 = "decimal(38,0)"
VALUE_TYPE = "decimal(12,4)"


def scaled_units(value: Column) -> Column:
    """A ``decimal(12,4)`` value as an exact integer count of ten-thousandths."""
    return (value * F.lit(10000)).cast(D38)


def _floor_div(a: Column, b: Column) -> Column:
    """Integer division of a non-negative ``a`` by a positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast(D38)


def round_ratio(n: Column, d: Column) -> Column:
    """``n / d`` rounded to an integer, ties away from zero; null when ``d`` is 0 or null."""
    n = n.cast(D38)
    d = d.cast(D38)
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(an * F.lit(2) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def round_ratio_long(n: Column, d: Column) -> Column:
    """``round_ratio`` on 64-bit integers, for operands known to stay below 2e18.

    Percent changes of ``decimal(12,4)`` values (``|u - base| * 10**6 < 2e18``)
    and means over short window frames qualify. The quotient of the exact
    multiple ``a - a mod b`` by ``b`` is formed in double precision and
    rounded, which is exact while the quotient is below 2**52; larger
    quotients are out of the ``decimal(12,4)`` range and become null anyway.
    Long arithmetic stays inside generated code, unlike ``decimal(38,0)``.
    """
    n = n.cast("long")
    d = d.cast("long")
    an, ad = F.abs(n), F.abs(d)
    num = an * F.lit(2) + ad
    den = ad * F.lit(2)
    q = F.round((num - F.pmod(num, den)).cast("double") / den.cast("double")).cast("long")
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def units_to_decimal(units: Column) -> Column:
    """Integer ten-thousandths back to ``decimal(12,4)``; null if out of range."""
    return (units.try_cast("decimal(20,0)") / F.lit(10000)).try_cast(VALUE_TYPE)


def pct_change_units(u: Column, base: Column) -> Column:
    """Percent change from ``base`` to ``u`` (both in units), in units; null on a 0 base."""
    return round_ratio((u.cast(D38) - base.cast(D38)) * F.lit(1000000), base)


def pct_change_units_long(u: Column, base: Column) -> Column:
    """``pct_change_units`` for values of ``decimal(12,4)`` range carried as longs."""
    return round_ratio_long((u - base) * F.lit(1000000), base)


def mean_units(total: Column, count: Column) -> Column:
    """Mean of values whose sum in units is ``total``, in units."""
    return round_ratio(total, count)


def pct_change(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100`` as ``decimal(12,4)``, exact, null on a 0 or null base."""
    return units_to_decimal(pct_change_units(scaled_units(value), scaled_units(base)))
