"""Numeric parsing and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str) -> Column:
    """A price such as ``88.4900`` as a double; empty or unparsable text gives null."""
    return _col(text).try_cast("double")


def parse_volume(text: Column | str) -> Column:
    """A volume such as ``1,889,920`` or ``860277.0000`` as a whole number.

    Thousands commas are removed, the text is read as a decimal number and
    truncated toward zero; unparsable text gives null.
    """
    cleaned = F.regexp_replace(_col(text), ",", "")
    return cleaned.try_cast("decimal(38,18)").try_cast("bigint")


def pct_change(current: Column | str, following: Column | str) -> Column:
    """``(following - current) * 100 / current``; null for a zero or null base."""
    cur, nxt = _col(current), _col(following)
    return F.try_divide((nxt - cur) * F.lit(100.0), cur)


def floor_div(value: Column | str, width: int) -> Column:
    """Exact integer floor of ``value / width``, negatives rounded down."""
    c = _col(value)
    w = F.lit(int(width))
    return ((c - F.pmod(c, w)).cast("decimal(38,0)") / w).cast("long")
