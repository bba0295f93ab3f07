"""Integer-batch operators: maximum, global sort and per-batch statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_of(batches: DataFrame) -> DataFrame:
    """Every non-null element: ``batch_id, idx, value`` (``idx`` its place in the batch)."""
    rows = batches.select("batch_id", F.posexplode("values").alias("idx", "value"))
    return rows.filter(F.col("value").isNotNull())


def global_max(batches: DataFrame) -> DataFrame:
    """The largest element over all batches: ``max_value``; null when there is none.

    Each row contributes its own maximum, so the reduction is one partial
    maximum per task.
    """
    return batches.agg(F.max(F.array_max("values")).alias("max_value"))


def batch_stats(batches: DataFrame) -> DataFrame:
    """Per batch: ``batch_id, n, distinct_values, min_value, max_value, total``.

    Computed row by row with array functions (no shuffle). ``total`` is an
    exact 38-digit sum.
    """
    present = F.filter(F.coalesce("values", F.array().cast("array<bigint>")), lambda v: v.isNotNull())
    n = F.size(present).cast("bigint")
    total = F.aggregate(
        present,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, v: acc + v.cast("decimal(38,0)"),
    )
    return batches.select(
        "batch_id",
        n.alias("n"),
        F.size(F.array_distinct(present)).cast("bigint").alias("distinct_values"),
        F.when(n > 0, F.array_min(present)).alias("min_value"),
        F.when(n > 0, F.array_max(present)).alias("max_value"),
        F.when(n > 0, total).alias("total"),
    )


def with_positions(ordered: DataFrame) -> DataFrame:
    """The rows of a sorted ``ordered`` with their 1-based position ``pos``.

    The sorted rows are checkpointed to the shared checkpoint folder, which
    fixes each partition's content and order; positions are then each
    partition's offset (from one count per partition) plus the row's place
    inside it. No step moves all rows into one task.
    """
    tagged = ordered.checkpoint(eager=True).select(
        "*",
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    sizes = tagged.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "part", "first_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    positioned = tagged.join(F.broadcast(offsets), "part")
    return positioned.select(
        (F.col("offset") + F.col("row_id") - F.col("first_id") + F.lit(1)).cast("bigint").alias("pos"),
        *ordered.columns,
    )


def global_sort(batches: DataFrame) -> DataFrame:
    """All elements in ascending order with their 1-based position: ``pos, value``.

    The elements are range-partitioned and sorted by ``(value, batch_id,
    idx)``; the tie-break makes every sort key unique, so even a value that
    fills a third of all elements is split across many tasks.
    """
    return with_positions(values_of(batches).orderBy("value", "batch_id", "idx").select("value"))
