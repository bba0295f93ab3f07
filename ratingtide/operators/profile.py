"""Key-skew profiles: how evenly a grouping key spreads rows before a shuffle.

Run before a join or aggregation on a key to see whether one value holds a
large share of rows (and so would hold up one task). Counts per key are
pre-aggregated inside each task, so profiling a skewed key is itself safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.text import entity_tags


def _top(key: str, count: str):
    # Largest count first, then the smaller key (code point order).
    return F.min_by(F.col(key), F.struct((-F.col(count)).alias("neg"), F.col(key).alias("k")))


def key_skew(df: DataFrame, key: str) -> DataFrame:
    """One row: ``rows, null_keys, distinct_keys, max_group, top_key, top_share, mean_group``.

    ``top_share`` is the largest group's share of all rows; ``mean_group`` the
    mean group size over non-null keys.
    """
    counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    stats = counts.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~keyed, F.col("n"))).alias("null_keys"),
        F.count_if(keyed).alias("distinct_keys"),
        F.max(F.when(keyed, F.col("n"))).alias("max_group"),
        F.min_by(
            F.when(keyed, F.col("key")),
            F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k"))),
        ).alias("top_key"),
    )
    zero = F.lit(0).cast("bigint")
    rows = F.coalesce("rows", zero)
    nulls = F.coalesce("null_keys", zero)
    return stats.select(
        rows.alias("rows"),
        nulls.alias("null_keys"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.coalesce("max_group", zero).alias("max_group"),
        "top_key",
        F.try_divide(F.col("max_group").cast("double"), rows).alias("top_share"),
        F.try_divide((rows - nulls).cast("double"), F.col("distinct_keys")).alias("mean_group"),
    )


def emitted_key_skew(df: DataFrame, keys_of_row) -> DataFrame:
    """Profile of keys that each row yields (zero or more per row).

    One row: ``rows, keys, keys_per_row, distinct_keys, max_group, top_key,
    top_share`` with ``top_share = max_group / keys``.
    """
    rows = df.select(F.count(F.lit(1))).scalar()
    emitted = df.select(F.explode(keys_of_row).alias("key"))
    counts = emitted.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(
        F.sum("n").alias("keys"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("n").alias("max_group"),
        _top("key", "n").alias("top_key"),
    )
    zero = F.lit(0).cast("bigint")
    keys = F.coalesce("keys", zero)
    return stats.select(
        rows.alias("rows"),
        keys.alias("keys"),
        F.try_divide(keys.cast("double"), rows).alias("keys_per_row"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.coalesce("max_group", zero).alias("max_group"),
        "top_key",
        F.try_divide(F.col("max_group").cast("double"), keys).alias("top_share"),
    )


def hashtag_key_skew(tweets: DataFrame) -> DataFrame:
    """Profile of extracted hashtags as grouping keys, every delivered row counted."""
    return emitted_key_skew(tweets, entity_tags("entities"))
