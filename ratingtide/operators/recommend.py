"""Predict ratings from how a product and a reviewer differ from the mean, and recommend products.

Few reviewers rate many products, so both differences are pulled towards zero
the more, the fewer ratings stand behind them. Every pair has a prediction:
an unknown product or reviewer adds nothing to the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingtide.operators.joins import dealt
from ratingtide.operators.numeric import with_positions

# So many ratings equal to the mean are added to those of each product and of each reviewer.
PRODUCT_PRIOR = 10
REVIEWER_PRIOR = 50
# The middle of the scale, predicted when there is nothing to learn from.
MIDDLE = 3.0


@dataclass
class Tastes:
    """The mean rating, ``asin, product`` and ``reviewerID, reviewer`` differences, and the pairs learned from."""

    mean: float
    products: DataFrame
    reviewers: DataFrame
    pairs: DataFrame


def learn(ratings: DataFrame) -> Tastes:
    """Learn from ``reviewerID, asin, overall``; ratings are summed per pair before anything is joined."""
    mean = ratings.agg(F.avg("overall")).first()[0]
    mean = MIDDLE if mean is None else mean
    pairs = ratings.groupBy("reviewerID", "asin").agg(F.count("overall").alias("n"), F.sum("overall").alias("total"))
    over = F.sum(F.col("total") - F.col("n") * mean)
    products = pairs.groupBy("asin").agg((over / (F.sum("n") + PRODUCT_PRIOR)).alias("product"))
    left = F.sum(F.col("total") - F.col("n") * (F.col("product") + mean))
    reviewers = pairs.join(dealt(products), "asin").groupBy("reviewerID").agg((left / (F.sum("n") + REVIEWER_PRIOR)).alias("reviewer"))
    return Tastes(mean, products, reviewers, pairs)


def predict(tastes: Tastes, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted``, from ``reviewerID`` and ``asin`` alone."""
    joined = rows.join(dealt(tastes.products), "asin", "left").join(dealt(tastes.reviewers), "reviewerID", "left")
    score = F.lit(tastes.mean) + F.coalesce("product", F.lit(0.0)) + F.coalesce("reviewer", F.lit(0.0))
    return joined.select(*rows.columns, score.alias("predicted"))


def recommend(tastes: Tastes, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest prediction that each reviewer has not rated.

    ``reviewerID, rank, asin, predicted``, ties to the smaller asin. All
    reviewers share one order of products. Somebody who rated n products finds
    k others among the first n + k, so no more pairs than that are ever made.
    """
    ranked = with_positions(tastes.products.orderBy(F.desc("product"), "asin"))
    rated = tastes.pairs.join(dealt(ranked.select("asin", "pos")), "asin").select("reviewerID", "pos")
    last = F.least(F.count(F.lit(1)) + k, F.lit(ranked.count()))
    open_ = rated.groupBy("reviewerID").agg(last.alias("last")).select("reviewerID", F.explode(F.sequence(F.lit(1), "last")).alias("pos"))
    order = Window.partitionBy("reviewerID").orderBy("pos")
    first = open_.join(rated, ["reviewerID", "pos"], "left_anti").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return predict(tastes, first.join(dealt(ranked), "pos").select("reviewerID", "rank", "asin"))
