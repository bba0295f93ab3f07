"""Bursts of reviewing: runs of one reviewer's reviews without a long pause.

Time is cut into spans as long as the greatest pause. Reviews of one span are
never further apart than that, so they belong together, and only the first and
last of each span decide where a session ends. However many reviews someone
writes, a window thus sees one row per span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date
from ratingtide.operators.joins import dealt

WEEK = 7 * 86400


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """``reviewerID, unixReviewTime, asin, overall`` once for all rows that are equal in every column."""
    kept = ["reviewerID", "unixReviewTime", "asin", "overall"]
    # The other columns only tell reviews apart, for which digests do; texts need not be moved.
    rest = F.md5(F.to_json(F.struct(*[c for c in reviews.columns if c not in kept]), {"ignoreNullFields": "false"}))
    return reviews.select(*kept, rest.alias("rest")).distinct().drop("rest")


def reviewer_sessions(reviews: DataFrame, pause: int = WEEK) -> DataFrame:
    """``reviewerID, first_date, last_date, reviews, products, avg_rating`` of every session.

    A session goes on while the next review comes at most ``pause`` seconds after
    the one before. Rows equal in all columns are one review.
    """
    if pause < 1:
        raise ValueError("a pause takes at least one second")
    once = distinct_reviews(reviews)
    sums = once.groupBy("reviewerID", F.floor(F.col("unixReviewTime") / pause).alias("span"), "asin").agg(
        F.min("unixReviewTime").alias("first"),
        F.max("unixReviewTime").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("total"),
    )
    order = Window.partitionBy("reviewerID").orderBy("span")
    spans = sums.groupBy("reviewerID", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opens = F.col("first") - F.lag("last").over(order) > pause
    begun = spans.withColumn("begins", F.when(F.coalesce(opens, F.lit(True)), F.col("first")))
    begun = begun.select("reviewerID", "span", F.max("begins").over(order).alias("begin"))
    return (
        sums.join(dealt(begun), ["reviewerID", "span"])
        .groupBy("reviewerID", "begin")
        .agg(
            epoch_to_date(F.min("first")).alias("first_date"),
            epoch_to_date(F.max("last")).alias("last_date"),
            F.sum("n").alias("reviews"),
            F.count_distinct("asin").alias("products"),
            F.try_divide(F.sum("total"), F.sum("rated").cast("double")).alias("avg_rating"),
        )
        .drop("begin")
    )
