"""Exact top-k search by inner product with MaxScore pruning.

Each dimension is a term; its posting list holds the component of every row of
a part of a shard. For a query, the most a term can add to any score bounds that term.
Terms are taken by falling bound: the essential ones, whose postings must be
read for every row, are those without which a row could still reach the k-th
best score found so far. Only rows that stay competitive are then probed in the
other, non-essential terms. Shards return their k best, and those are merged.

A shard is what one task reads of the table, so vectors are never moved. Queries
go out to all shards in blocks of bounded size, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingtide.session import new_run_dir, stored

SCALE = 256
# Numbers in a block of queries: 16 MB of them.
QUERY_NUMBERS = 2 << 20
# Rows of a shard scored together; each such part starts from the best scores of the parts before it.
_PART = 2048


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of ``floor(SCALE * x)``; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _exact(rows: np.ndarray, queries: np.ndarray) -> type:
    """The number type in which all inner products of integers are exact: floats while they fit, else longs."""
    most = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    return np.float64 if most < 2**53 else np.int64


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def max_score(
    query: np.ndarray, own_id: int, part: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], k: int, before: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best among the rows of ``before`` and those of ``part`` but ``own_id``.

    A part has its ids, its postings (a row for each term) and the lowest and highest entry of each posting list.
    """
    ids, postings, low, high = part
    top_ids, top = before
    if len(top) < k:
        scores = query @ postings
    else:
        least = top[-1]
        bound = np.maximum(query * low, query * high)
        order = np.argsort(-bound, kind="stable")
        rest = np.concatenate((np.cumsum(bound[order][::-1])[::-1], np.zeros(1, bound.dtype)))
        essential = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
        terms = order[:essential]
        scores = query[terms] @ postings[terms]
        for a in range(essential, len(order), 8):
            live = np.flatnonzero(scores + rest[a] >= least)
            ids, scores, postings = ids[live], scores[live], postings[:, live]
            terms = order[a : a + 8]
            scores = scores + query[terms] @ postings[terms]
    others = ids != own_id
    all_ids, scores = np.concatenate((top_ids, ids[others])), np.concatenate((top, scores[others].astype(np.int64)))
    at = _best(scores, all_ids, k)
    return all_ids[at], scores[at]


def _search(rows: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The ``k`` best rows of each shard for each query of one block."""
    query_ids, wanted = asked["vec_id"].to_numpy(), _matrix(asked["embedding"])

    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = [none] * len(query_ids)
        for batch in batches:
            for a in range(0, batch.num_rows, _PART):
                rows = batch.slice(a, _PART)
                values = _matrix(rows.column("embedding"))
                terms = min(values.shape[1], wanted.shape[1])
                kind = _exact(values[:, :terms], wanted[:, :terms])
                own = np.ascontiguousarray(values[:, :terms].astype(kind).T)
                part = rows.column("vec_id").to_numpy(), own, own.min(1), own.max(1)
                for q, query in enumerate(wanted[:, :terms].astype(kind)):
                    best[q] = max_score(query, query_ids[q], part, k, best[q])
        columns = np.repeat(query_ids, [len(ids) for ids, _ in best]), *(np.concatenate(c) for c in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    merged = rows.mapInArrow(shard, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``; components count as
    ``floor(256 * x)``. Returns ``query_id, rank, vec_id, score``: fewer than
    ``k`` rows where there are fewer candidates, ties to the smaller id. A row
    with the query's own id is no candidate. A repeated query counts once (of
    different vectors under one id, the smallest), repeated candidates each
    count. Rows without id, and vectors that are null or hold a null or
    non-finite component, take no part. Scores must fit a long.

    The result of each block of queries is stored before the next one is sent.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd
    rows = vectors.filter(sound).select("vec_id", "embedding")
    asked = queries.filter(sound).groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    asked = stored(asked, "queries")
    blocks = -(-(asked.agg(F.sum(F.size("embedding") + 1)).first()[0] or 0) // QUERY_NUMBERS)
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    folder = new_run_dir(vectors.sparkSession, "nearest")
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            _search(rows, own, k).write.mode("append").parquet(folder)
            found = vectors.sparkSession.read.schema(found.schema).parquet(folder)
    return found
