"""Jobs of this package over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.llm import fingerprints, language, passages, pieces, quality, repeats, secrets, toxicity, vectors, whitening
from ratingtide.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def fold(parts: int) -> Column:
    """A document's fold for holding rows out of training, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it lies."""
    return passages.benchmark_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, base_dir, "documents")
    model = language.train(docs.filter(fold(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth vector."""
    rows = table(spark, base_dir, "embeddings")
    return vectors.top_k(rows, rows.filter(F.col("vec_id") % 50 == 0), 5)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return fingerprints.near_duplicate_groups(table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document; the digest covers the base kinds."""
    found = secrets.find_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.BASE_RULES
    ]
    digest = F.sha2(secrets.joined_spans(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.joined_spans(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of every document, and whether decoding them gives its text again."""
    vocabulary = pieces.load_vocabulary()
    coded = pieces.encode(table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    back = pieces.decode(coded, vocabulary)
    intact = F.col("decoded").eqNullSafe(F.col("text")).alias("intact")
    return back.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", intact)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    grammar = toxicity.train(docs, table(spark, base_dir, "labels").filter(fold(5) != 0))
    found = toxicity.score(docs, grammar, keep=["doc_id"])
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted, "matched_clauses")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels of two thirds."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    field = quality.train(docs, table(spark, base_dir, "labels").filter(fold(3) != 1))
    found = quality.score(docs, field, keep=["doc_id"])
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", predicted, "bad_share")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the 16 directions of largest variance; ``deviation`` is null where a long cannot hold it."""
    found = whitening.whiten(table(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of words, how many lie in passages that stand elsewhere too, and a digest of the rest."""
    found = repeats.without_repeats(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
