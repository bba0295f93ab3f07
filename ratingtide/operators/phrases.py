"""Phrase search over an index of word positions.

The index has one row per word and page with the places of that word on the
page. It is sorted by word, so a search reads only the parts with the words of
its phrases, and never a text. A word of every page is spread over many parts,
since pages split it further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.functions.text import letter_words

INDEX = "word string, doc_id string, page long, positions array<int>"


def write_word_positions(corpus: DataFrame, path: str) -> None:
    """Write the index of a corpus of ``doc_id, text`` rows; each row is a page of its own, repeated or not."""
    pages = corpus.withColumn("page", F.monotonically_increasing_id())
    words = pages.select("doc_id", "page", F.posexplode(letter_words("text")).alias("position", "word"))
    # Words are dealt by range once; grouping and order then need no further shuffle.
    grouped = words.repartitionByRange("word", "page").groupBy("word", "page", "doc_id")
    places = grouped.agg(F.array_sort(F.collect_list("position")).alias("positions"))
    places.select("word", "doc_id", "page", "positions").sortWithinPartitions("word", "page").write.parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """Where the phrases occur, from the index alone: ``phrase, doc_id, pages, occurrences``.

    Phrases are split into words as texts are, so case, punctuation and line
    breaks do not matter. All words of a phrase follow one another on one page;
    overlapping occurrences each count. A phrase without words is nowhere.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.withColumn("words", letter_words("phrase"))
    wanted = {word for row in asked.collect() for word in row.words}
    parts = asked.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    index = spark.read.schema(INDEX).parquet(path).filter(F.col("word").isin(sorted(wanted)))
    # Where a phrase would begin for each place of one of its words; it does where all its words agree.
    begins = F.transform("positions", lambda p: p - F.col("offset"))
    found = (
        index.join(F.broadcast(parts), "word")
        .groupBy("phrase", "doc_id", "page", "length")
        .agg(F.collect_list(begins).alias("begins"))
        .filter(F.size("begins") == F.col("length"))
    )
    shared = F.reduce("begins", F.get("begins", F.lit(0)), lambda a, b: F.array_intersect(a, b))
    return (
        found.select("phrase", "doc_id", F.size(shared).cast("long").alias("n"))
        .filter("n > 0")
        .groupBy("phrase", "doc_id")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("occurrences"))
    )
