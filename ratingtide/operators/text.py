"""Text-collection operators: word counts, inverted index, shared vocabulary.

A corpus is a DataFrame of ``(doc_id, text)`` rows; a document may span many
rows (pages). Every operator reduces to ``(word, doc_id)`` keys, which Spark
pre-aggregates inside each task, so a document or word holding a large
share of the text never sits whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingtide.functions.text import letter_words, tokens
from ratingtide.operators.ranking import top_k


def token_rows(corpus: DataFrame) -> DataFrame:
    """One ``(doc_id, word)`` row per token occurrence."""
    return corpus.select("doc_id", F.explode(tokens("text")).alias("word"))


def word_count(corpus: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased token: ``word, count``."""
    return token_rows(corpus).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(corpus: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``, ties to the smaller word."""
    return top_k(word_count(corpus), "count", "word", k)


def postings(corpus: DataFrame) -> DataFrame:
    """One row per word and document holding it: ``word, doc_id, count``."""
    return token_rows(corpus).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(corpus: DataFrame) -> DataFrame:
    """Each word with the sorted, distinct list of documents containing it.

    Each task collects a word's distinct documents before the one shuffle by
    word. The list for a very common word grows with the number of
    documents; use ``postings`` where that matters.
    """
    return token_rows(corpus).groupBy("word").agg(F.array_sort(F.collect_set("doc_id")).alias("docs"))


def common_words(corpus: DataFrame) -> DataFrame:
    """Letters-only words found in every document of the corpus.

    Documents are counted before any text is read, so a document without
    words still counts (and then no word is common). Documents are counted,
    not collected.
    """
    n_docs = corpus.select(F.count_distinct("doc_id")).scalar()
    words = corpus.select("doc_id", F.explode(letter_words("text")).alias("word"))
    # (word, doc) pairs are deduplicated inside each task and shuffled twice:
    # by pair to drop the copies of other tasks, then by word to count.
    per_word = words.groupBy("word").agg(F.count_distinct("doc_id").alias("docs"))
    return per_word.filter(F.col("docs") == n_docs).select("word")


def vocabulary_stats(corpus: DataFrame) -> DataFrame:
    """Per document: ``doc_id, pages, tokens, distinct_words``."""
    pages = corpus.groupBy("doc_id").agg(F.count(F.lit(1)).alias("pages"))
    per_word = postings(corpus)
    stats = per_word.groupBy("doc_id").agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    zero = F.lit(0).cast("bigint")
    return pages.join(stats, "doc_id", "left").select(
        "doc_id",
        "pages",
        F.coalesce("tokens", zero).alias("tokens"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
    )


def keywords(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Words frequent in a document and rare in others: ``doc_id, position, word, score``.

    ``score`` is the word's occurrences times the log of all documents over
    those with the word, to nine decimals; ties go to the smaller word. Words
    of every document score nothing and are left out.
    """
    documents = corpus.select(F.count_distinct("doc_id")).scalar()
    counts = (
        corpus.select("doc_id", F.explode(letter_words("text")).alias("word"))
        .groupBy("doc_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") < documents)
    score = F.round(F.col("n") * F.log(documents / F.col("docs")), 9)
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return (
        counts.join(spread, "word")
        .select("doc_id", "word", score.alias("score"))
        .filter(F.col("score") > 0)
        .withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= int(k))
        .select("doc_id", "position", "word", "score")
    )
