"""Named learning jobs: review sentiment from wording, and product recommendations from ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.operators import classify, recommend
from ratingtide.plans.common import table
from ratingtide.session import new_run_dir
from ratingtide.sources.sinks import write_table

# Reviews before 2015-01-01 00:00 UTC train the model; later ones are scored.
TRAIN_BEFORE = 1420070400


def rating_from_review_text(spark: SparkSession, base_dir: str, split_at: int = TRAIN_BEFORE) -> DataFrame:
    """Learn from earlier reviews' wording whether a review is positive; predict later ones.

    One row per later rated review: ``reviewerID, asin, unixReviewTime,
    overall, predicted_positive``.
    """
    rated = table(spark, base_dir, "reviews").filter(F.col("overall").isNotNull())
    model = classify.train_sentiment(rated.filter(F.col("unixReviewTime") < F.lit(split_at)))
    later = rated.filter(F.col("unixReviewTime") >= F.lit(split_at))
    scored = classify.predict_positive(model, later)
    return scored.select("reviewerID", "asin", "unixReviewTime", "overall", "predicted_positive")


def product_recommender(
    spark: SparkSession, base_dir: str, output: str | None = None, split_at: int = TRAIN_BEFORE, k: int = 10
) -> DataFrame:
    """Learn from earlier ratings how a reviewer would rate a product; predict the later ratings.

    Writes ``predictions`` and, for each reviewer known from earlier ratings,
    ``recommendations`` of ``k`` products to ``output``; returns the predictions:
    ``reviewerID, asin, unixReviewTime, overall, predicted``.
    """
    rated = table(spark, base_dir, "reviews").filter(F.col("overall").isNotNull())
    rated = rated.select("reviewerID", "asin", "unixReviewTime", "overall")
    tastes = recommend.learn(rated.filter(F.col("unixReviewTime") < F.lit(split_at)))
    out = output or new_run_dir(spark, "recommender")
    write_table(recommend.recommend(tastes, k), f"{out}/recommendations")
    predictions = recommend.predict(tastes, rated.filter(F.col("unixReviewTime") >= F.lit(split_at)))
    write_table(predictions, f"{out}/predictions")
    return spark.read.schema(predictions.schema).parquet(f"{out}/predictions")
