"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest side that may be broadcast on a size check.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
# Compressed files hold at most about so many times their size.
_MOST_COMPRESSED = 16


def has_at_most(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    A value counts as 16 bytes, a text as its length besides. Each task
    counts its own rows; only the counts are shuffled. Nothing is counted where
    the input files are so small that no selection of their rows can exceed this.
    """
    estimated = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimated * _MOST_COMPRESSED <= min(max_bytes, 16 * max_rows):
        return True
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    size = sum(texts, F.lit(16 * len(df.columns)))
    rows, used = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size.cast("long")), F.lit(0))).first()
    return rows <= max_rows and used <= max_bytes


def dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt out anew, for the side of a join that was just grouped by the join key.

    Both sides then come straight from a shuffle, and adaptive execution can
    split a key that holds a large share of the other side.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
