"""Exact rounding.

``round2`` rounds to hundredths with ties going up: ``floor(100 x + 0.5) / 100``.
It is always applied to an exact value -- a decimal, or a ratio of two integers --
never to an accumulated double, so results do not depend on summation order or
partitioning. ``round1`` rounds a stored value's shortest decimal form to one
decimal with ties away from zero, the way the dashboards print numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, y: Column) -> Column:
    """``floor(x / y)`` for integral ``x`` and ``y > 0``, exact, as ``decimal(38,0)``.

    ``x - pmod(x, y)`` is a multiple of ``y``, so the decimal division has no
    remainder; 38 digits leave room for products of two long sums.
    """
    xd, yd = x.cast("decimal(38,0)"), y.cast("decimal(38,0)")
    return ((xd - F.pmod(xd, yd)) / yd).cast("decimal(38,0)")


def _round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``floor(scale * num / den + 0.5) / scale`` for integral values, with ``den != 0``."""
    n = F.when(den < 0, -num.cast("decimal(38,0)")).otherwise(num.cast("decimal(38,0)"))
    d = F.abs(den.cast("decimal(38,0)"))
    q = floor_div(n, d)
    r = (n - q * d).cast("decimal(38,0)")
    frac = floor_div(r * (2 * scale) + d, d * 2)
    return (q * scale + frac).cast("double") / float(scale)


def round2_ratio(num: Column, den: Column) -> Column:
    """``round2(num / den)`` for long ``num`` and ``den``; null when ``den`` is 0 or null.

    With the sign moved into the numerator, ``num / den = q + r / den`` with
    ``0 <= r < den``; then ``floor(100 num / den + 0.5)`` equals
    ``100 q + floor((200 r + den) / (2 den))``, all in long arithmetic.
    """
    return F.when((den == 0) | den.isNull() | num.isNull(), F.lit(None).cast("double")).otherwise(
        _round_ratio(num, den, 100)
    )


def round1_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to one decimal, ties away from zero; null when ``den`` is 0."""
    negative = (num < 0) != (den < 0)
    magnitude = _round_ratio(F.abs(num), F.abs(den), 10)
    return F.when((den == 0) | den.isNull() | num.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    )


def round2_decimal(value: Column) -> Column:
    """``round2`` of an exact decimal value, returned as the nearest double."""
    hundredths = F.floor(value * 100 + F.lit(0.5).cast("decimal(2,1)"))
    return hundredths.cast("double") / 100.0


def round1(value: Column) -> Column:
    """One decimal, ties away from zero, applied to the shortest decimal form of a double."""
    return F.round(value.cast("decimal(38,18)"), 1).cast("double")


def round2_half_up(value: Column) -> Column:
    """Two decimals, ties away from zero, on the shortest decimal form of a double."""
    return F.round(value.cast("decimal(38,18)"), 2).cast("double")


def cents(value: Column) -> Column:
    """A double holding an exact 2-decimal value, as a long number of hundredths."""
    return F.round(value.cast("decimal(38,18)") * 100, 0).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
