"""Exact rounding and ratio helpers.

Rates are rounded half up from exact integer arithmetic, so no intermediate
rounding (decimal division keeps only a few places, doubles keep binary noise)
can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) of non-negative longs: subtract the remainder, divide as decimals."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def ratio_half_up(num: Column | str, den: Column | str, places: int, precision: int = 10) -> Column:
    """num / den rounded half up to ``places``, as decimal(precision, places).

    Both inputs are integral.  Null when either is null or den is 0.
    """
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    scale = 10 ** places
    pos = _floor_div(n * (2 * scale) + d, d * 2)
    neg = -_floor_div((-n) * (2 * scale) + d, d * 2)
    q = F.when(d == 0, F.lit(None).cast("long")).when(n >= 0, pos).otherwise(neg)
    return (q.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})")


def mean_half_up(total: Column | str, count: Column | str, value_scale: int, places: int,
                 precision: int = 20) -> Column:
    """Exact mean total / count of decimals with ``value_scale`` places, rounded half up."""
    units = (_c(total) * F.lit(10 ** value_scale)).cast("long")
    return ratio_half_up(units, _c(count).cast("long") * F.lit(10 ** value_scale), places, precision)


def date_key(c: Column | str) -> Column:
    """The integer yyyyMMdd of a date or timestamp (UTC)."""
    d = F.to_date(_c(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: Column | str) -> Column:
    """The date of an integer yyyyMMdd key."""
    k = _c(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def surrogate_key(*cols: Column | str) -> Column:
    """A stable 64-bit key of business values; batch and stream agree without coordination."""
    return F.xxhash64(*[_c(c) for c in cols])


def plain_decimal_text(c: Column | str, places: int) -> Column:
    """A decimal rounded half to even and printed without exponent."""
    return F.bround(_c(c).cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")
