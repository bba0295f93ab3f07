"""Top-k selection with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, count_col: str, key_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``count_col``, ties to the smaller ``key_col``.

    Planned as a take-ordered top-k: each task keeps its own best ``k`` rows
    and only those are merged, so the full counts are never sorted. The rank
    (1 to ``k``) is numbered over the ``k`` survivors only.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    best = df.orderBy(*order).limit(int(k))
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, key_col, count_col)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], count_col: str, key_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the ``k`` rows with the largest count, ties to the smaller key.

    The ``rank <= k`` filter on a row number lets Spark cut each group to
    ``k`` rows inside every task before the shuffle, so a group with a huge
    number of candidates never reaches one task whole.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*groups).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= int(k)).select(*groups, rank_col, key_col, count_col)
