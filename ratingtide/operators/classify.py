"""Predict from review wording whether a review is positive (4 or 5 stars).

A Spark ML pipeline: the summary and text are tokenised into words, hashed
into a fixed-width vector of word presence (no vocabulary to collect),
weighted by inverse document frequency and fed to a logistic regression.
Training and scoring are distributed; only the model's coefficients reach
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE_FROM = 4.0


def with_wording(reviews: DataFrame) -> DataFrame:
    """Adds ``wording``: summary and review text, a null counting as empty."""
    wording = F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("reviewText", F.lit("")))
    return reviews.withColumn("wording", wording)


def with_label(reviews: DataFrame) -> DataFrame:
    """Adds ``label``: 1.0 for a rating of 4 or more, else 0.0."""
    return reviews.withColumn("label", (F.col("overall") >= F.lit(POSITIVE_FROM)).cast("double"))


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.05, max_iter: int = 60) -> Pipeline:
    """Word presence (not counts) generalises best from few reviews: a long
    review repeating neutral words should not outweigh one telling word."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="wording", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features, binary=True),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def train_sentiment(training: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on rated reviews."""
    rated = with_label(with_wording(training.filter(F.col("overall").isNotNull())))
    return sentiment_pipeline(**params).fit(rated)


def predict_positive(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """The input columns plus ``predicted_positive``."""
    scored = model.transform(with_wording(reviews))
    return scored.withColumn("predicted_positive", F.col("prediction") == F.lit(1.0)).select(
        *reviews.columns, "predicted_positive"
    )
