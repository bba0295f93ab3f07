"""Next-day forecasts of share prices, each from what was known before its month.

The least-squares fits need only sums over earlier rows. These are taken per
month and added up over the months before, so no forecast ever sees later data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_ROWS = 30
_TERMS = {"n": "1", "c": "c", "r": "r", "y": "y", "cc": "c * c", "rr": "r * r", "cr": "c * r", "cy": "c * y", "ry": "r * y"}


def _spread(a: str, b: str) -> Column:
    """Sum of products of two centred terms."""
    return F.col(a + b) - F.col(a) * F.col(b) / F.col("n")


def close_forecasts(changes: DataFrame) -> DataFrame:
    """``company, date, forecast, baseline, actual`` for ``company, date, rating, close`` rows of percent changes.

    ``forecast`` is linear in the day's two changes, ``baseline`` in that of the
    close alone. Both are fitted to all companies' rows whose next day lies in an
    earlier month, and null where those are under 30 or leave the fit open.
    """
    ahead = Window.partitionBy("company").orderBy("date")
    rows = changes.select(
        "company", "date", F.col("close").alias("c"), F.col("rating").alias("r"), F.lead("close").over(ahead).alias("y"), F.lead("date").over(ahead).alias("next")
    ).filter("c is not null and r is not null")
    sums = rows.filter("y is not null").groupBy(F.trunc("next", "month").alias("month")).agg(*(F.sum(F.expr(f"double({x})")).alias(k) for k, x in _TERMS.items()))
    # One row a month: few enough for one window.
    months = rows.select(F.trunc("date", "month").alias("month")).distinct().join(sums, "month", "full")
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.select("month", *(F.sum(k).over(before).alias(k) for k in _TERMS))
    cc, rr, cr, cy, ry = (_spread(*pair) for pair in ("cc", "rr", "cr", "cy", "ry"))
    free = cc * rr - cr * cr
    open_fit = (F.col("n") < LEAST_ROWS) | (free <= 1e-12 * cc * rr)
    mean = lambda k: F.col(k) / F.col("n")
    of = lambda x: F.when(~open_fit, x)
    b, d, f = of(F.try_divide(cy * rr - ry * cr, free)), of(F.try_divide(ry * cc - cy * cr, free)), of(F.try_divide(cy, cc))
    fits = known.select(
        "month", b.alias("b"), d.alias("d"), f.alias("f"), (mean("y") - b * mean("c") - d * mean("r")).alias("a"), (mean("y") - f * mean("c")).alias("e")
    )
    found = rows.join(F.broadcast(fits), F.trunc("date", "month") == F.col("month"))
    return found.select("company", "date", F.expr("a + b * c + d * r").alias("forecast"), F.expr("e + f * c").alias("baseline"), F.col("y").alias("actual"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """``company, days, forecast_error, baseline_error``: root mean squared errors over days with both and an outcome."""
    told = forecasts.filter("forecast is not null and actual is not null")
    error = lambda name: F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2)).alias(f"{name}_error")
    return told.groupBy("company").agg(F.count(F.lit(1)).alias("days"), error("forecast"), error("baseline"))
