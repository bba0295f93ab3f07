"""What a product's page says about its reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.operators.sessions import distinct_reviews

PRAISE = 4.0


def _most_helpful(kind: Column) -> Column:
    """The review of a kind with the most helpful votes; ties go to fewer votes in all, the later one, and the smaller text."""
    votes = lambda k: F.coalesce(F.get("helpful", F.lit(k)), F.lit(0))
    order = F.struct((-votes(0)).alias("votes"), votes(1).alias("all"), (-F.col("unixReviewTime")).alias("time"), F.col("reviewText").alias("text"))
    return F.min(F.when(kind & F.col("reviewText").rlike(r"[^\p{IsWhite_Space}]"), order))


def review_digest(reviews: DataFrame) -> DataFrame:
    """``asin, reviews, avg_rating, praise, praise_votes, criticism, criticism_votes`` of every reviewed product.

    Rows equal in all columns are one review. Praise has a rating of 4 or more,
    criticism a lower one. Each task keeps one text of either kind per product.
    """
    counts = distinct_reviews(reviews).groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating"))
    best = reviews.groupBy("asin").agg(
        _most_helpful(F.col("overall") >= PRAISE).alias("good"), _most_helpful(F.col("overall") < PRAISE).alias("bad")
    )
    shown = [(F.col("good"), "praise"), (F.col("bad"), "criticism")]
    texts = [c for best_one, name in shown for c in (best_one["text"].alias(name), (-best_one["votes"]).alias(f"{name}_votes"))]
    return counts.join(best, "asin").select("asin", "reviews", "avg_rating", *texts)
