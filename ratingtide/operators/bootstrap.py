"""How certain a correlation is, by drawing its rows again and again."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 10_000
# Fewer rows say too little about how they might have fallen out.
LEAST_ROWS = 30
_AT_ONCE = 1_000_000


def correlation_interval(x: np.ndarray, y: np.ndarray, seed: int, level: float = 0.95) -> tuple[float, float] | None:
    """The middle ``level`` of the correlation over resamples of the pairs, each as many as there are; None if no resample has one."""
    n = len(x)
    x, y = x - x.mean(), y - y.mean()
    terms = np.stack([x, y, x * x, y * y, x * y], axis=1)
    rng, found, left = np.random.default_rng(seed), [], RESAMPLES
    while left:
        size = min(left, max(1, _AT_ONCE // n))
        left -= size
        # How often each pair is drawn is all that matters.
        sx, sy, sxx, syy, sxy = (rng.multinomial(n, np.full(n, 1 / n), size) @ terms / n).T
        vx, vy = sxx - sx * sx, syy - sy * sy
        varied = (vx > 1e-12 * terms[:, 2].mean()) & (vy > 1e-12 * terms[:, 3].mean())
        found.append(((sxy - sx * sy)[varied] / np.sqrt(vx[varied] * vy[varied])).clip(-1, 1))
    found = np.concatenate(found)
    return tuple(np.quantile(found, [(1 - level) / 2, (1 + level) / 2]).tolist()) if len(found) else None


def correlation_intervals(series: DataFrame, seed: int = 0) -> DataFrame:
    """``company, low, high`` for ``company, date, avgRating, close`` rows; rows with a null side are left out.

    Companies with few rows have no interval. The same seed and rows give the
    same interval, whatever their order. A company has at most a few rows a day,
    so one task can hold them.
    """

    def interval(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("date", "ascending"), ("avgRating", "ascending"), ("close", "ascending")])
        company = rows["company"][0].as_py()
        x, y = rows["avgRating"].to_numpy(), rows["close"].to_numpy()
        varied = len(x) >= LEAST_ROWS and np.ptp(x) > 0 and np.ptp(y) > 0
        found = correlation_interval(x, y, zlib.crc32(f"{seed}:{company}".encode())) if varied else None
        low, high = found or (None, None)
        return pa.table({"company": [company], "low": pa.array([low], pa.float64()), "high": pa.array([high], pa.float64())})

    usable = series.select("company", "date", "avgRating", "close").filter(F.col("avgRating").isNotNull() & F.col("close").isNotNull())
    return usable.groupBy("company").applyInArrow(interval, "company string, low double, high double")
