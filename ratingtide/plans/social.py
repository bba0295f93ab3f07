"""Named tweet jobs: hashtags, users, brand mentions and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.operators import heavy, profile
from ratingtide.operators import social as ops
from ratingtide.plans.common import table
from ratingtide.plans.text import _TOKEN_RE
from ratingtide.session import new_run_dir
from ratingtide.sources.sinks import write_table

_TAGS = "(SELECT h.text AS hashtag FROM (SELECT unnest(entities.hashtags) AS h FROM tweets) WHERE h.text IS NOT NULL)"
_UTC_DAY_MS = "(DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER))"


def _tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "tweets")


TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM (SELECT hashtag, count(*) AS count FROM {_TAGS} GROUP BY hashtag)
ORDER BY count DESC, hashtag LIMIT 20
"""


def top_hashtags(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used extracted hashtags, every delivered row counted."""
    return ops.top_hashtags(_tweets(spark, base_dir), k)


FREQUENT_HASHTAGS_SQL = f"""
SELECT tok AS hashtag, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{_TOKEN_RE}')) AS tok FROM tweets)
WHERE starts_with(tok, '#') GROUP BY tok HAVING count(*) >= 20
"""


def frequent_hashtags(spark: SparkSession, base_dir: str, threshold: int = 20) -> DataFrame:
    """Raw ``#`` tokens of tweet text used at least ``threshold`` times."""
    return ops.frequent_hashtags(_tweets(spark, base_dir), threshold)


TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, screen_name) AS INTEGER) AS rank, screen_name, tweets
FROM (SELECT t."user".screen_name AS screen_name, count(*) AS tweets FROM tweets t
      WHERE t."user".screen_name IS NOT NULL GROUP BY 1)
ORDER BY tweets DESC, screen_name LIMIT 40
"""


def top_users(spark: SparkSession, base_dir: str, k: int = 40) -> DataFrame:
    """The ``k`` screen names with the most tweets."""
    return ops.top_users(_tweets(spark, base_dir), k)


HASHTAG_COUNTS_BY_DAY_SQL = f"""
WITH t AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT day, h.text AS hashtag, count(*) AS count
FROM (SELECT {_UTC_DAY_MS} AS day, unnest(entities.hashtags) AS h FROM t)
WHERE h.text IS NOT NULL GROUP BY day, h.text
"""


def hashtag_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily use of each extracted hashtag over distinct tweets."""
    return ops.hashtag_counts_by_day(_tweets(spark, base_dir))


def hashtag_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct users per extracted hashtag."""
    return ops.hashtag_distinct_users(_tweets(spark, base_dir))


BRAND_MENTIONS_IN_TWEETS_SQL = f"""
WITH toks AS (
  SELECT id, {_UTC_DAY_MS} AS day,
         regexp_replace(regexp_replace(tok, '^#', ''), '[^\\pL\\pN]+$', '') AS token
  FROM (SELECT id, timestamp_ms, unnest(regexp_extract_all(lower(text), '{_TOKEN_RE}')) AS tok FROM tweets))
SELECT c.company, t.day, count(DISTINCT t.id) AS tweets
FROM toks t JOIN companies c ON t.token = c.company GROUP BY c.company, t.day
"""


def brand_mentions_in_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily number of distinct tweets naming each listed company by name or hashtag."""
    return ops.brand_mentions(_tweets(spark, base_dir), table(spark, base_dir, "companies"))


HASHTAG_KEY_SKEW_SQL = f"""
WITH c AS (SELECT hashtag AS key, count(*) AS n FROM {_TAGS} GROUP BY hashtag),
s AS (
  SELECT (SELECT count(*) FROM tweets) AS rows, coalesce(sum(n), 0) AS keys, count(*) AS distinct_keys,
         coalesce(max(n), 0) AS max_group,
         (SELECT key FROM c ORDER BY n DESC, key LIMIT 1) AS top_key
  FROM c)
SELECT rows, keys, keys / rows AS keys_per_row, distinct_keys, max_group, top_key,
       CASE WHEN keys = 0 THEN NULL ELSE max_group / keys END AS top_share
FROM s
"""


def hashtag_key_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew profile of extracted hashtags as grouping keys."""
    return profile.hashtag_key_skew(_tweets(spark, base_dir))


def summarise_hashtags(spark: SparkSession, base_dir: str, output: str) -> DataFrame:
    """Write a small summary of each day's hashtags, which ``hashtag_heavy_hitters`` answers from; returns them."""
    write_table(heavy.daily_summaries(_tweets(spark, base_dir)), output)
    return spark.read.schema(heavy.SUMMARIES).parquet(output)


def hashtag_heavy_hitters(spark: SparkSession, base_dir: str, summaries: str | None = None, share: float = 0.01) -> DataFrame:
    """The leading hashtags of each month with an estimate of their uses: ``month, hashtag, uses``.

    ``summaries`` names the folder of summaries written before, and then no tweet
    is read. Otherwise they are written to the shared work folder first.
    """
    if summaries is None:
        summaries = new_run_dir(spark, "hashtag_summaries")
        summarise_hashtags(spark, base_dir, summaries)
    days = spark.read.schema(heavy.SUMMARIES).parquet(summaries)
    return heavy.leading_hashtags(days, F.date_format("day", "yyyy-MM"), share).withColumnRenamed("span", "month")
