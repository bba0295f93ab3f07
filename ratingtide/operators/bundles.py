"""Sets of products that are often bought together, by FP-growth over co-purchase lists."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.operators.catalog import also_bought_rows
from ratingtide.session import stored


def baskets(products: DataFrame) -> DataFrame:
    """``asin, items``: the distinct products named in the co-purchase lists of all rows of an asin."""
    return also_bought_rows(products, "asin").groupBy("asin").agg(F.collect_set("target").alias("items"))


def frequent_bundles(baskets: DataFrame, min_share: float = 0.02, min_baskets: int = 3) -> DataFrame:
    """``products, baskets`` for every set of two or more items in enough baskets.

    Enough is at least ``min_baskets`` and the share ``min_share`` of all.
    ``products`` is in ascending order. Each task grows the sets that end in its
    own items, from the baskets with them, so no task needs them all.
    """
    held = stored(baskets.select("items"), "baskets")
    total = held.count()
    # In decimals, as 0.02 * 50 must not ask for more than one basket.
    least = max(min_baskets, ceil(Decimal(str(min_share)) * total), 1)
    if total < least:
        return held.select(F.col("items").alias("products"), F.lit(0).cast("long").alias("baskets")).limit(0)
    # Spark rounds the share times all baskets up, so half a basket less gives the number that is meant.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(held).freqItemsets
    return found.filter(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))
