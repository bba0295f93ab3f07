"""Named streaming jobs: each streams an input table to the end and returns its result table.

The input table's files are the arrivals; the job runs with an
``availableNow`` trigger (everything that has landed, then stop) and keeps
its checkpoint and result under a run folder in the shared work folder, or
under ``run_dir`` when given. Calling a job again with the same ``run_dir``
resumes from the checkpoint: rows already processed are neither lost nor
counted twice.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ratingtide.operators.market import all_company_matches
from ratingtide.operators.reviews import few, listings_per_asin, matching_products
from ratingtide.plans import social
from ratingtide.plans.common import DEFAULT_COMPANY, RATING_FLOOR, table
from ratingtide.plans.reviews import _UTC_DAY
from ratingtide.schemas import FLAT_TWEETS, REVIEWS, TWEETS
from ratingtide.session import new_run_dir
from ratingtide.sources.tables import table_path
from ratingtide.streaming import jobs
from ratingtide.streaming.upsert import UpsertTable

# Files taken per micro-batch, so a large backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def _arrivals(
    spark: SparkSession, base_dir: str, name: str, schema, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table: its folder of part files, or the single file it is."""
    path = table_path(base_dir, name)
    parsed = urlparse(path)
    local = parsed.scheme in ("", "file")
    if local and os.path.isfile(parsed.path if parsed.scheme else path):
        folder = path.rsplit("/", 1)[0]
        return jobs.read_arrivals(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)
    return jobs.read_arrivals(spark, path, schema, None, max_files_per_trigger)


def _run_dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return (run_dir or new_run_dir(spark, job)).rstrip("/")


LOAD_TWEETS_SQL = """
SELECT id, make_timestamp(timestamp_ms * 1000) AS ts, text, lang, t."user".screen_name AS screen_name,
       list_transform(entities.hashtags, lambda h: h.text) AS hashtags
FROM tweets t
"""


def load_tweets(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest the tweet stream into a flat typed tweet table, every delivery kept."""
    run = _run_dir(spark, "tweets", run_dir)
    stream = _arrivals(spark, base_dir, "tweets", TWEETS)
    jobs.run_until_caught_up(jobs.ingest_tweets(stream, f"{run}/table", f"{run}/checkpoint"))
    with_day = StructType([*FLAT_TWEETS.fields, StructField("day", DateType())])
    return spark.read.schema(with_day).parquet(f"{run}/table").select(*FLAT_TWEETS.names)


def _upsert(spark: SparkSession, aggregated: DataFrame, run: str, keys, schema) -> DataFrame:
    result = UpsertTable(f"{run}/table", keys, schema)
    jobs.run_until_caught_up(jobs.upsert_stream(aggregated, result, f"{run}/checkpoint"))
    return result.read(spark)


PRODUCT_RATING_STREAM_SQL = """
SELECT asin, count(*) AS reviews, avg(overall) AS avgRating, max(unixReviewTime) AS last_review
FROM reviews GROUP BY asin
"""


def product_rating_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per product review count, mean rating and latest review time, upserted as reviews arrive."""
    run = _run_dir(spark, "product_ratings", run_dir)
    stream = _arrivals(spark, base_dir, "reviews", REVIEWS)
    return _upsert(spark, jobs.product_ratings(stream), run, ["asin"], jobs.PRODUCT_RATINGS)


STREAMING_COMPANY_DAILY_RATING_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(r.unixReviewTime / 86400) AS INTEGER) AS date,
       count(*) AS reviews, avg(r.overall) AS avgRating
FROM reviews r JOIN products p ON r.asin = p.asin
WHERE strpos(lower(p.title), ' zentora ') > 0 AND p.price > 50
GROUP BY 1
"""


def streaming_company_daily_rating(
    spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, run_dir: str | None = None
) -> DataFrame:
    """A company's daily review count and mean rating, updated in place as late reviews arrive."""
    run = _run_dir(spark, "company_daily_ratings", run_dir)
    matched = matching_products(table(spark, base_dir, "products"), company, RATING_FLOOR)
    # A stream-static join re-reads its static side every micro-batch; the
    # listings are kept for the run instead of rescanning the catalogue.
    listings = listings_per_asin(matched).persist(StorageLevel.MEMORY_AND_DISK)
    static = F.broadcast(listings) if few(matched) else listings
    stream = _arrivals(spark, base_dir, "reviews", REVIEWS)
    try:
        return _upsert(spark, jobs.company_daily_ratings(stream, static), run, ["date"], jobs.DAILY_RATINGS)
    finally:
        listings.unpersist()


TRENDING_HASHTAGS_HOURLY_STREAM_SQL = """
WITH t AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT make_timestamp(CAST(floor(timestamp_ms / 3600000) AS BIGINT) * 3600000000) AS window_start,
       h.text AS hashtag, count(*) AS count
FROM (SELECT timestamp_ms, unnest(entities.hashtags) AS h FROM t)
WHERE h.text IS NOT NULL GROUP BY 1, 2
"""


def trending_hashtags_hourly_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly counts of extracted hashtags over distinct tweets, late tweets included."""
    run = _run_dir(spark, "hourly_hashtags", run_dir)
    stream = _arrivals(spark, base_dir, "tweets", TWEETS)
    return _upsert(spark, jobs.hourly_tag_counts(stream), run, ["window_start", "hashtag"], jobs.HOURLY_TAGS)


USER_TWEET_COUNTS_STREAM_SQL = """
SELECT t."user".screen_name AS screen_name, count(DISTINCT id) AS tweets,
       make_timestamp(max(timestamp_ms) * 1000) AS last_ts
FROM tweets t WHERE t."user".screen_name IS NOT NULL GROUP BY 1
"""


def user_tweet_counts_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count of distinct tweets and latest tweet time per screen name."""
    run = _run_dir(spark, "user_tweet_counts", run_dir)
    stream = _arrivals(spark, base_dir, "tweets", TWEETS)
    return _upsert(spark, jobs.user_tweet_counts(stream), run, ["screen_name"], jobs.USER_COUNTS)


TWEETS_BEFORE_REVIEWS_STREAM_SQL = f"""
WITH reviewed AS (
  SELECT c.company, {_UTC_DAY} AS date, count(*) AS reviews
  FROM reviews r JOIN products p ON r.asin = p.asin JOIN companies c ON strpos(lower(p.title), ' ' || lower(c.company) || ' ') > 0
  WHERE p.price > 50 GROUP BY 1, 2),
mentions AS ({social.BRAND_MENTIONS_IN_TWEETS_SQL})
SELECT r.company, r.date, r.reviews, CAST(sum(m.tweets) AS BIGINT) AS tweets
FROM reviewed r JOIN mentions m ON r.company = m.company AND m.day BETWEEN r.date - 7 AND r.date - 1
GROUP BY r.company, r.date, r.reviews
"""


def tweets_before_reviews_stream(spark: SparkSession, base_dir: str, days: int = 7, run_dir: str | None = None) -> DataFrame:
    """For each date with reviews of a company, how many tweets named it on the ``days`` dates before.

    Both inputs are streams that run side by side. Each keeps its daily counts
    current, and the two small tables are joined when read; so it does not matter
    which side comes first, or how late.
    """
    run = _run_dir(spark, "tweets_before_reviews", run_dir)
    companies = table(spark, base_dir, "companies")
    listings = all_company_matches(table(spark, base_dir, "products"), companies).persist(StorageLevel.MEMORY_AND_DISK)
    counted = {
        "reviews": (jobs.company_reviews(_arrivals(spark, base_dir, "reviews", REVIEWS), listings), jobs.COMPANY_REVIEWS),
        "mentions": (jobs.company_mentions(_arrivals(spark, base_dir, "tweets", TWEETS), companies), jobs.COMPANY_MENTIONS),
    }
    tables = {name: UpsertTable(f"{run}/{name}/table", ["company", "date"], schema) for name, (_, schema) in counted.items()}
    try:
        running = [jobs.upsert_stream(stream, tables[name], f"{run}/{name}/checkpoint") for name, (stream, _) in counted.items()]
        for query in running:
            jobs.run_until_caught_up(query)
    finally:
        listings.unpersist()
    return jobs.mentions_before_reviews(tables["reviews"].read(spark), tables["mentions"].read(spark), days)
