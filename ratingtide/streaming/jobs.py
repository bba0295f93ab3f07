"""Structured Streaming jobs over arriving reviews and tweets.

Sources are folders that files land in (processed in arrival order, a
bounded number of files per micro-batch); any streaming DataFrame with the
same columns works as well. Every job keeps its progress in a checkpoint
folder, so a stopped job resumes after its last committed micro-batch
without losing or repeating rows. Aggregates are kept in Spark's state
store and each micro-batch's changed rows are upserted into an
``UpsertTable``; appends go to a Parquet file sink, whose commit log makes
them exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ratingtide.functions.dates import epoch_to_date
from ratingtide.functions.text import entity_tags, mention_tokens
from ratingtide.operators.social import tweet_day
from ratingtide.streaming.upsert import UpsertTable

# Tweets arrive up to three days late; one more day of margin is kept.
DEFAULT_LATENESS = "4 days"
# Most files that a micro-batch of tweets adds to a day.
FILES_PER_DAY = 4

PRODUCT_RATINGS = StructType(
    [
        StructField("asin", StringType()),
        StructField("reviews", LongType()),
        StructField("avgRating", DoubleType()),
        StructField("last_review", LongType()),
    ]
)
DAILY_RATINGS = StructType(
    [
        StructField("date", DateType()),
        StructField("reviews", LongType()),
        StructField("avgRating", DoubleType()),
    ]
)
HOURLY_TAGS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("hashtag", StringType()),
        StructField("count", LongType()),
    ]
)
USER_COUNTS = StructType(
    [
        StructField("screen_name", StringType()),
        StructField("tweets", LongType()),
        StructField("last_ts", TimestampType()),
    ]
)
COMPANY_REVIEWS = StructType(
    [StructField("company", StringType()), StructField("date", DateType()), StructField("reviews", LongType())]
)
COMPANY_MENTIONS = StructType(
    [StructField("company", StringType()), StructField("date", DateType()), StructField("tweets", LongType())]
)


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived.

    Fails when rows came later than the query waits for them, and tells how
    many: they are missing from its result.
    """
    dropped: dict[int, int] = {}
    running = True
    while running:
        running = not query.awaitTermination(5)
        for progress in query.recentProgress:
            dropped[progress["batchId"]] = sum(s["numRowsDroppedByWatermark"] for s in progress["stateOperators"])
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if late := sum(dropped.values()):
        raise RuntimeError(f"{late} rows arrived too late and were dropped; allow more lateness and run again from the start")


# --- tweets ---------------------------------------------------------------------------


def flatten_tweets(tweets: DataFrame) -> DataFrame:
    """``id, ts, text, lang, screen_name, hashtags``: event time in UTC, tags in order."""
    tags = F.transform(F.col("entities.hashtags"), lambda h: h.getField("text"))
    return tweets.select(
        "id",
        F.timestamp_millis("timestamp_ms").alias("ts"),
        "text",
        "lang",
        F.col("user.screen_name").alias("screen_name"),
        tags.alias("hashtags"),
    )


def ingest_tweets(tweets: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every delivered tweet, flattened, to the Parquet table at ``output``.

    The table is split into folders by the UTC ``day`` of the tweet, so jobs
    over a time range read only its days. Rows are dealt by day and a part of
    the day first, so a micro-batch adds few files to each folder.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    flat = flatten_tweets(tweets).withColumn("day", utc_day)
    flat = flat.repartition("day", F.pmod(F.xxhash64("id"), F.lit(FILES_PER_DAY)))
    writer = (
        flat.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def _distinct_tweets(tweets: DataFrame, lateness: str, *columns) -> DataFrame:
    """``id, ts, *columns`` once per tweet id.

    Copies are identical, so the event time is part of the key and the
    watermark lets Spark forget ids older than ``lateness``. Only the needed
    columns are kept before the shuffle.
    """
    timed = tweets.select("id", F.timestamp_millis("timestamp_ms").alias("ts"), *columns)
    return timed.withWatermark("ts", lateness).dropDuplicates(["id", "ts"])


def hourly_tag_counts(tweets: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming ``window_start, hashtag, count`` per clock hour over distinct tweets."""
    tags = _distinct_tweets(tweets, lateness, "entities").select(
        "ts", F.explode(entity_tags("entities")).alias("hashtag")
    )
    counts = tags.groupBy(F.window("ts", "1 hour"), "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "hashtag", "count")


def user_tweet_counts(tweets: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming ``screen_name, tweets, last_ts`` over distinct tweets with a screen name."""
    named = _distinct_tweets(tweets, lateness, F.col("user.screen_name").alias("screen_name"))
    named = named.filter(F.col("screen_name").isNotNull())
    return named.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("tweets"), F.max("ts").alias("last_ts")
    )


def company_mentions(tweets: DataFrame, companies: DataFrame) -> DataFrame:
    """Streaming ``company, date, tweets``: distinct tweets of a UTC day that name a listed company.

    A tweet may come however late: every mention is remembered by its id, which
    takes far less than the tweets do.
    """
    tokens = tweets.select("id", tweet_day().alias("date"), F.explode(F.array_distinct(mention_tokens("text"))).alias("company"))
    mentions = tokens.join(companies.select("company").distinct(), "company").dropDuplicates(["id", "company"])
    return mentions.groupBy("company", "date").agg(F.count(F.lit(1)).alias("tweets"))


# --- reviews ----------------------------------------------------------------------------


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Streaming ``asin, reviews, avgRating, last_review``; every delivered row counts."""
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("avgRating"),
        F.max("unixReviewTime").alias("last_review"),
    )


def company_daily_ratings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Streaming ``date, reviews, avgRating`` of one company's reviews.

    ``listings`` is a static ``asin, listings`` table (matching product rows
    per asin); each review counts once per matching product row. Late
    reviews update their own day, however late.
    """
    pairs = reviews.join(listings, "asin")
    weight = F.col("listings")
    totals = pairs.groupBy(epoch_to_date("unixReviewTime").alias("date")).agg(
        F.sum(weight).alias("reviews"),
        F.sum(F.col("overall") * weight).alias("rating_sum"),
        F.sum(F.when(F.col("overall").isNotNull(), weight)).alias("rated"),
    )
    return totals.select(
        "date",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.try_divide(F.col("rating_sum"), F.col("rated").cast("double")).alias("avgRating"),
    )


def company_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Streaming ``company, date, reviews``, with a static table ``asin, company, listings`` of matching product rows."""
    pairs = reviews.join(listings, "asin")
    return pairs.groupBy("company", epoch_to_date("unixReviewTime").alias("date")).agg(F.sum("listings").alias("reviews"))


def mentions_before_reviews(reviews: DataFrame, mentions: DataFrame, days: int = 7) -> DataFrame:
    """``company, date, reviews, tweets`` for dates with reviews and with tweets on the ``days`` dates before."""
    later = F.explode(F.sequence(F.lit(1), F.lit(int(days)))).alias("later")
    ahead = mentions.select("company", "date", "tweets", later).withColumn("date", F.date_add("date", F.col("later")))
    before = ahead.groupBy("company", "date").agg(F.sum("tweets").alias("tweets"))
    return reviews.join(before, ["company", "date"]).select("company", "date", "reviews", "tweets")


def upsert_stream(
    aggregated: DataFrame, table: UpsertTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` current: every micro-batch upserts the keys it changed."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
