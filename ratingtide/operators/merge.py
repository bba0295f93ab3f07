"""One record per product out of repeated and conflicting catalogue rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.schemas import PRODUCTS


def _united(lists: str) -> Column:
    """All distinct non-null elements of a column of lists, in order; null where no row has a list."""
    found = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set(lists)))))
    return F.when(F.count(lists) > 0, found)


def merged_catalogue(products: DataFrame) -> DataFrame:
    """One row per asin with the columns of the catalogue, the same for any order of its rows.

    Co-purchase lists, category paths and ranked categories of all rows are put
    together. Of different titles, prices, image links or ranks of one category,
    the smallest stays. Merging the result again changes nothing.
    """
    flat = products.select(
        "asin", "title", "price", "imUrl", "categories",
        F.col("related.also_bought").alias("bought"), F.col("related.also_viewed").alias("viewed"), F.map_entries("salesRank").alias("ranks"),
    )
    merged = flat.groupBy("asin").agg(
        *(F.min(c).alias(c) for c in ("title", "price", "imUrl")),
        _united("bought").alias("also_bought"), _united("viewed").alias("also_viewed"), _united("categories").alias("categories"), _united("ranks").alias("ranks"),
    )
    related = F.when(F.col("also_bought").isNotNull() | F.col("also_viewed").isNotNull(), F.struct("also_bought", "also_viewed"))
    # In order, so that the first rank of a category is its smallest.
    known = F.filter("ranks", lambda r: r["value"].isNotNull())
    names = F.array_distinct(F.transform(known, lambda r: r["key"]))
    least = F.transform(names, lambda n: F.get(F.filter(known, lambda r: r["key"] == n), F.lit(0))["value"])
    full = merged.withColumn("related", related).withColumn("salesRank", F.map_from_arrays(names, least))
    return full.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


def conflicting_products(products: DataFrame) -> DataFrame:
    """``asin, titles, prices`` of products whose rows differ in title or price, with these values."""
    found = products.groupBy("asin").agg(F.array_sort(F.collect_set("title")).alias("titles"), F.array_sort(F.collect_set("price")).alias("prices"))
    return found.filter((F.size("titles") > 1) | (F.size("prices") > 1))
