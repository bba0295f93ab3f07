"""Date expressions: epoch seconds to UTC dates, quote dates, period keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default analysis window: 2013-01-01 00:00 to 2014-01-01 00:00 UTC, epoch seconds.
DEFAULT_BEGIN = 1356998400
DEFAULT_END = 1388534400

# Period keys a rating or price series can be grouped by.
TIMEFRAMES = ("day", "week", "month", "year_month", "10days")

_SECONDS_PER_DAY = 86400


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds.

    Pure integer arithmetic, so the result never depends on the session or
    machine time zone.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_date(seconds: int) -> _dt.date:
    """UTC calendar date of an epoch-seconds bound, computed on the driver."""
    return _dt.datetime.fromtimestamp(int(seconds), tz=_dt.timezone.utc).date()


def parse_quote_date(text: Column | str) -> Column:
    """A quote file's ``yyyy/MM/dd`` date; null for anything else (intraday times)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, "yyyy/MM/dd")


def check_timeframe(timeframe: str) -> str:
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {timeframe!r}; expected one of {', '.join(TIMEFRAMES)}")
    return timeframe


def period_key(date: Column | str, timeframe: str) -> Column:
    """The key a date falls under for a timeframe.

    ``day`` keeps the date. ``week`` is the ISO week number and ``month`` the
    month number, both without the year, so equal numbers of different years
    merge (30 December 2013 is in week 1). ``year_month`` is ``yyyy-MM``.
    ``10days`` is the first nine characters of ``yyyy-MM-dd``: days 1-9, 10-19,
    20-29 and 30-31 of a month.
    """
    c = F.col(date) if isinstance(date, str) else date
    check_timeframe(timeframe)
    if timeframe == "day":
        return c
    if timeframe == "week":
        return F.weekofyear(c)
    if timeframe == "month":
        return F.month(c)
    if timeframe == "year_month":
        return F.date_format(c, "yyyy-MM")
    return F.substring(F.date_format(c, "yyyy-MM-dd"), 1, 9)
