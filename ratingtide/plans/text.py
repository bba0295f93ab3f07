"""Named text jobs over the book pages and the review texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.functions.text import tokens
from ratingtide.operators import phrases as phrase_index
from ratingtide.operators import text as ops
from ratingtide.operators.ranking import top_k_per_group
from ratingtide.plans.common import table
from ratingtide.session import new_run_dir

# Tokens in SQL: runs of characters outside the Unicode White_Space set, listed out.
_TOKEN_RE = r"[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_TOKENS = f"(SELECT title, unnest(regexp_extract_all(lower(text), '{_TOKEN_RE}')) AS word FROM book_pages)"


def book_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The book pages as a corpus: ``doc_id`` is the book title, one row per page."""
    pages = table(spark, base_dir, "book_pages")
    return pages.select(F.col("title").alias("doc_id"), "text")


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word"


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all pages, repeated pages included."""
    return ops.word_count(book_corpus(spark, base_dir))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 50
"""


def top_words(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ranked, ties to the smaller word."""
    return ops.top_words(book_corpus(spark, base_dir), k)


INVERTED_INDEX_SQL = f"SELECT word, list_sort(list(DISTINCT title)) AS docs FROM {_TOKENS} GROUP BY word"


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word with the sorted list of book titles containing it."""
    return ops.inverted_index(book_corpus(spark, base_dir))


INVERTED_INDEX_POSTINGS_SQL = f"SELECT word, title, count(*) AS count FROM {_TOKENS} GROUP BY word, title"


def inverted_index_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted index as one ``word, title, count`` row per word and book."""
    return ops.postings(book_corpus(spark, base_dir)).select(
        "word", F.col("doc_id").alias("title"), "count"
    )


COMMON_WORDS_SQL = f"""
WITH words AS (
  SELECT DISTINCT title, lower(regexp_replace(word, '\\P{{L}}', '', 'g')) AS word
  FROM (SELECT title, unnest(regexp_extract_all(text, '{_TOKEN_RE}')) AS word FROM book_pages))
SELECT word FROM words WHERE word <> '' GROUP BY word
HAVING count(*) = (SELECT count(DISTINCT title) FROM book_pages)
"""


def common_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letters-only words found in every book."""
    return ops.common_words(book_corpus(spark, base_dir))


BOOK_VOCABULARY_STATS_SQL = f"""
WITH pages AS (SELECT title, count(*) AS pages FROM book_pages GROUP BY title),
toks AS (SELECT title, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM {_TOKENS} GROUP BY title)
SELECT p.title, p.pages, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_words, 0) AS distinct_words
FROM pages p LEFT JOIN toks t ON p.title = t.title
"""


def book_vocabulary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book: pages, word occurrences and distinct words."""
    return ops.vocabulary_stats(book_corpus(spark, base_dir)).withColumnRenamed("doc_id", "title")


REVIEW_TOP_WORDS_BY_RATING_SQL = f"""
WITH w AS (
  SELECT overall, unnest(regexp_extract_all(lower(reviewText), '{_TOKEN_RE}')) AS word
  FROM reviews WHERE overall IS NOT NULL),
c AS (SELECT overall, word, count(*) AS count FROM w GROUP BY overall, word),
r AS (SELECT overall, CAST(row_number() OVER (PARTITION BY overall ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def review_top_words_by_rating(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """For each star rating, the ``k`` words used most in reviews with that rating."""
    reviews = table(spark, base_dir, "reviews").filter(F.col("overall").isNotNull())
    words = reviews.select("overall", F.explode(tokens("reviewText")).alias("word"))
    counts = words.groupBy("overall", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, ["overall"], "count", "word", k)


def book_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart: ``title, position, word, score``."""
    return ops.keywords(book_corpus(spark, base_dir), k).withColumnRenamed("doc_id", "title")


SEARCHED_PHRASES = ("of the", "and the", "the battery", "one of the")

BOOK_PHRASE_SEARCH_SQL = f"""
WITH pages AS (
  SELECT title, list_filter(list_transform(regexp_extract_all(text, '{_TOKEN_RE}'),
           lambda w: lower(regexp_replace(w, '\\P{{L}}', '', 'g'))), lambda w: w <> '') AS words FROM book_pages),
phrases AS (SELECT phrase, string_split(phrase, ' ') AS parts FROM (SELECT unnest({list(SEARCHED_PHRASES)}) AS phrase)),
hits AS (
  SELECT phrase, title,
         len(list_filter(range(1, len(words) + 1), lambda i: words[i:i + len(parts) - 1] = parts)) AS n FROM pages, phrases)
SELECT phrase, title, count(*) AS pages, CAST(sum(n) AS BIGINT) AS occurrences FROM hits WHERE n > 0 GROUP BY phrase, title
"""


def index_book_words(spark: SparkSession, base_dir: str, output: str) -> DataFrame:
    """Write the index of word positions that ``book_phrase_search`` answers from; returns it."""
    phrase_index.write_word_positions(book_corpus(spark, base_dir), output)
    return spark.read.schema(phrase_index.INDEX).parquet(output)


def book_phrase_search(
    spark: SparkSession, base_dir: str, phrases: Sequence[str] = SEARCHED_PHRASES, index: str | None = None
) -> DataFrame:
    """Pages and occurrences of each phrase per book: ``phrase, title, pages, occurrences``.

    ``index`` names the folder of an index written before, and then no text is
    read. Otherwise one is written to the shared work folder first.
    """
    if index is None:
        index = new_run_dir(spark, "book_words")
        index_book_words(spark, base_dir, index)
    return phrase_index.find_phrases(spark, index, phrases).withColumnRenamed("doc_id", "title")
