"""Catalogue operators: co-purchase counts, sales-rank histograms, price quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.numbers import floor_div
from ratingtide.operators.ranking import top_k
from ratingtide.schemas import PRODUCTS

# Price quantiles reported by default.
DEFAULT_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def also_bought_rows(products: DataFrame, *keep: str) -> DataFrame:
    """One row per non-null element of ``related.also_bought``: ``*keep, target``."""
    rows = products.select(*keep, F.explode(F.col("related.also_bought")).alias("target"))
    return rows.filter(F.col("target").isNotNull())


def also_bought_counts(products: DataFrame) -> DataFrame:
    """How often each asin is named in co-purchase lists: ``asin, count``.

    Counts are combined inside each task first, so a product named in a
    large share of all lists is one partial count per task.
    """
    return also_bought_rows(products).groupBy(F.col("target").alias("asin")).agg(
        F.count(F.lit(1)).alias("count")
    )


def co_purchase_counts(products: DataFrame) -> DataFrame:
    """``asin, count, in_catalogue`` for every asin named in a co-purchase list."""
    listed = products.select("asin").distinct().withColumn("listed", F.lit(True))
    return also_bought_counts(products).join(listed, "asin", "left").select(
        "asin", "count", F.coalesce("listed", F.lit(False)).alias("in_catalogue")
    )


def most_co_purchased(products: DataFrame) -> DataFrame:
    """The asin named most often (ties to the smaller asin): ``asin, count``."""
    return top_k(also_bought_counts(products), "count", "asin", 1).select("asin", "count")


def most_co_purchased_record(products: DataFrame) -> DataFrame:
    """Every catalogue row of the most co-purchased asin; empty when it is not listed.

    The winner is a single row, so broadcasting it is bounded; no value
    passes through the driver.
    """
    winner = most_co_purchased(products).select("asin")
    return products.join(F.broadcast(winner), "asin").select(*PRODUCTS.names)


def sales_rank_histogram(products: DataFrame, category: str = "Music", width: int = 1000) -> DataFrame:
    """Counts of one category's ranks in buckets of ``width``: ``bucket, count``."""
    if width <= 0:
        raise ValueError("width must be positive")
    ranks = products.select(F.col("salesRank").getItem(category).alias("rank")).filter(
        F.col("rank").isNotNull()
    )
    return ranks.groupBy(floor_div("rank", width).alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def sales_rank_histograms(products: DataFrame, width: int = 1000) -> DataFrame:
    """Histograms of every category at once: ``category, bucket, count``."""
    if width <= 0:
        raise ValueError("width must be positive")
    entries = products.select(F.explode("salesRank").alias("category", "rank")).filter(
        F.col("rank").isNotNull()
    )
    return entries.groupBy("category", floor_div("rank", width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def price_quantiles(
    products: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate price quantiles: ``q, price``, one row per probability.

    Each task summarises its prices in a bounded sketch; the rank error is at
    most ``1 / accuracy`` of the count. With no prices every ``price`` is null.
    """
    qs = [float(q) for q in probabilities]
    found = products.agg(F.percentile_approx("price", qs, accuracy).alias("p"))
    pairs = F.transform(
        F.array(*[F.lit(q) for q in qs]),
        lambda q, i: F.struct(q.alias("q"), F.get(F.col("p"), i).alias("price")),
    )
    return found.select(F.explode(pairs).alias("r")).select("r.q", "r.price")


def category_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every node of the category tree: ``path, products, reviews, avg_rating``.

    A node is any leading part of a category path, its names joined by
    `` > ``; a path ends before its first null name. Reviews are summed per
    product first, so a best-seller is one row in the join.
    """
    whole = F.explode("categories").alias("names")
    known = F.aggregate(
        "names",
        F.struct(F.lit(True).alias("open"), F.array().cast("array<string>").alias("names")),
        lambda s, x: F.struct(
            (s["open"] & x.isNotNull()).alias("open"),
            F.when(s["open"] & x.isNotNull(), F.concat(s["names"], F.array(x))).otherwise(s["names"]).alias("names"),
        ),
        lambda s: s["names"],
    )
    parts = products.select("asin", whole).select("asin", known.alias("names")).filter(F.size("names") > 0)
    leading = F.transform(F.sequence(F.lit(1), F.size("names")), lambda n: F.array_join(F.slice("names", 1, n), " > "))
    nodes = parts.select("asin", F.explode(leading).alias("path")).distinct()
    rated = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("overall").alias("total"), F.count("overall").alias("rated")
    )
    return nodes.join(rated, "asin", "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"),
    )
