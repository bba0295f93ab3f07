"""Whitening of embedding vectors, with covariances found by polarisation.

A vector's entries become whole numbers. Over the distinct vectors, each task
adds up the squares of every centred entry and of the sum of every two entries.
The variance of a sum is both variances and twice the covariance, so
differences of variances give every covariance. All sums are exact, however
the rows are dealt out. Only these d * (d + 1) / 2 totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.session import stored

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
# An entry beyond this has no whole number of 64 bits.
_LARGEST = 2.0**50
# Rows handled at once, so that arrays of a few numbers for each entry stay small.
_ROWS = 4096
# Variance, as a share of the largest, that rounding alone can leave in a direction without any.
_NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: ``centre`` and ``rest / n`` add up to the mean of each dimension.

    ``directions`` has a column for each component, ``variances`` its variance and ``explained`` that as a share of all.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of the rows of ``x``; NaN for a component without variance."""
        centred = (x - self.centre) - self.rest.astype(np.float64) / self.n
        scale = np.where(self.variances > 0, self.variances, np.nan)
        return centred @ self.directions / np.sqrt(scale)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _exact(bound: int) -> type:
    """The number type for sums up to ``bound``: longs while they fit, else Python's unbounded integers."""
    return np.int64 if bound < 2**63 else object


def _sums(x: np.ndarray) -> np.ndarray:
    return x.astype(_exact(int(np.abs(x).max()) * len(x))).sum(0)[None]


def pair_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of centred entries (on the diagonal) and of the sums of two (above it)."""
    x = x - centre
    x = x.astype(_exact(4 * int(np.abs(x).max()) ** 2 * len(x)))
    out = np.zeros((x.shape[1],) * 2, x.dtype)
    for i in range(x.shape[1]):
        out[i, i] = np.square(x[:, i]).sum()
        out[i, i + 1 :] = np.square(x[:, i, None] + x[:, i + 1 :]).sum(0)
    return out


def _totals(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """Sums over all rows of the matrix that ``part`` makes of some of them; each task sends one matrix."""

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                found = part(_matrix(batch.column("x").slice(a, _ROWS)))
                found = found if kind == "double" else found.astype(object)
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            value = pa.array(total.ravel().tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), value], ["i", "j", "value"])

    sums = rows.select("x").mapInArrow(per_task, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value"))
    return {(i, j): value for i, j, value in sums.collect()}


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as ``floor(64 * entry) + 1000000``, of every vector that has them."""
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False)))
    whole = vectors.filter(sound).select("vec_id", F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")) + OFFSET).alias("x"))
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    return whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), longest - F.size("x"))))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all rows of ``distinct``, whose ``x`` are whole numbers; None without rows or entries."""
    one = distinct.first()
    if not one or not one.x:
        return None
    n, d = distinct.count(), len(one.x)
    sums = _totals(distinct, _sums, "decimal(38,0)")
    total = np.array([int(sums[0, i]) for i in range(d)], object)
    centre = np.array([round(t / n) for t in total], np.int64)
    rest = total - n * centre.astype(object)
    squares = _totals(distinct, lambda x: pair_squares(x, centre), "decimal(38,0)")
    # Variances times n * n are whole numbers; what the rounded centre left over is taken off here.
    single = [n * int(squares[i, i]) - rest[i] ** 2 for i in range(d)]
    covariance = np.diag([v / n**2 for v in single])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * int(squares[i, j]) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    values = np.where(values > _NO_VARIANCE * max(values[0], 0), values, 0.0)
    return Whitening(n, centre, rest, directions, values, values / (np.trace(covariance) or 1.0))


def identity_error(distinct: DataFrame, found: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at the worst entry; None without variance."""
    varied = found.variances > 0
    if not varied.any():
        return None

    def products(x: np.ndarray) -> np.ndarray:
        white = found.project(x)[:, varied]
        return white.T @ white

    sums = _totals(distinct, products, "double")
    return max(abs(value / found.n - (i == j)) for (i, j), value in sums.items())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the ``components`` directions of largest variance, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``vec_id, component``
    (from 1), ``n, deviation, whitened, explained, identity_error``: ``n`` is the
    number of distinct vectors, over which all means and variances are taken;
    ``deviation`` is the exact squared distance from the mean times ``n * n``;
    ``explained`` is the component's share of all variance.

    Vectors that are null or hold a null, non-finite or enormous entry (2**50
    and more) are left out. Shorter vectors end in zeros. Ids may be null or
    repeated. A component without variance has ``whitened`` null. Without
    vectors there are no rows.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    whole = whole_vectors(vectors)
    distinct = stored(whole.select("x").distinct(), "whitening")
    found = fit(distinct, components)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, found)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(found.variances)
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(a, _ROWS)
                x = _matrix(rows.column("x"))
                largest = found.n * (int(np.abs(x - found.centre).max()) + 1)
                kind = _exact(x.shape[1] * largest**2)
                off = found.n * (x - found.centre).astype(kind) - found.rest.astype(kind)
                deviation = pa.array((off * off).sum(1).tolist(), pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(x)), k)
                white = found.project(x).ravel()
                columns = [
                    rows.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), found.n)),
                    deviation.take(pa.array(each)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(found.explained, len(x))),
                    pa.array([error] * len(each), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.select(F.col("vec_id").cast("long"), "x").mapInArrow(per_batch, schema)
