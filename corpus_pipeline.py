"""A corpus made ready for training, stage by stage.

Each stage takes the documents the one before kept. All but the last return the
columns of ``documents``; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.llm import fingerprints, language, passages, pieces, secrets
from ratingtide.llm.queries import fold, table
from ratingtide.session import Rounds


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in a language that no labelled text has; name the language of the others.

    A language given is kept. Texts decide what goes, labels only train.
    """
    model = language.train(docs.filter(fold(5) != 0))
    found = language.identify(docs, model).filter(language.in_known_language())
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return fingerprints.first_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return passages.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts, and count characters anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's tokens for training."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it, and removed after."""
    docs, rounds = table(spark, sf_dir, "documents"), Rounds(spark, "corpus")
    for _, stage in STAGES[:-1]:
        docs = rounds.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
