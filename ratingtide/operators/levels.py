"""Lasting changes of level in a series of values: its best cut into runs.

Every run costs the squared distance of its values from their mean, and a fixed
amount besides, which grows with the spread and the logarithm of the length of
the series. The cheapest cut of each beginning of the series gives that of the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs this close, relative to each other, are equal.
EQUAL = 1e-9


def best_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of the cheapest cut; of equally cheap ones, that with the earliest last run, and so on back."""
    n = len(values)
    # From the first value on, so that a constant series has exact zeros.
    off = values - values[0]
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (off, off * off))
    penalty = 2 * max(squares[n] / n - (sums[n] / n) ** 2, 0.0) * np.log(n)
    cost, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size = np.arange(end, 0, -1)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size, 0.0)
        total = cost[:end] + spread + penalty
        cost[end] = total.min()
        begin[end] = np.argmax(total <= cost[end] * (1 + EQUAL))
    runs, end = [], n
    while end:
        runs.append((int(begin[end]), end))
        end = begin[end]
    return runs[::-1]


def level_runs(series: DataFrame) -> DataFrame:
    """``company, series, first_date, last_date, days, mean`` of each run of every series.

    ``series`` has ``company, series, date, value``; null values are left out. A
    series has at most one value a day, so one task can hold it.
    """

    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        values, dates = rows["value"].to_numpy(), rows["date"].to_pylist()
        runs = best_runs(values)
        return pa.table({
            "company": [rows["company"][0].as_py()] * len(runs),
            "series": [rows["series"][0].as_py()] * len(runs),
            "first_date": [dates[a] for a, _ in runs],
            "last_date": [dates[b - 1] for _, b in runs],
            "days": pa.array([b - a for a, b in runs], pa.int64()),
            "mean": [float(values[a:b].mean()) for a, b in runs],
        })

    schema = "company string, series string, first_date date, last_date date, days long, mean double"
    return series.filter(F.col("value").isNotNull()).groupBy("company", "series").applyInArrow(cut, schema)
