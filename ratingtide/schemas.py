"""Declared schemas of every input and typed table.

Jobs always read with one of these schemas, never an inferred one, so a field
missing from a record becomes null instead of failing the read, and the plan
is the same whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


COMPANIES = StructType(_strings("company", "name", "ticker", "quote_file", "exchange"))

# One raw CSV line of a quote file, every field still text.
RAW_QUOTES = StructType(_strings("quote_file", "date", "close", "volume", "open", "high", "low"))

# Quote lines after parsing, tagged with the company whose file they came from.
QUOTES = StructType(
    [
        StructField("company", StringType()),
        StructField("date", DateType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
    ]
)

RELATED = StructType(
    [
        StructField("also_bought", ArrayType(StringType())),
        StructField("also_viewed", ArrayType(StringType())),
    ]
)

PRODUCTS = StructType(
    [
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("price", DoubleType()),
        StructField("imUrl", StringType()),
        StructField("related", RELATED),
        StructField("salesRank", MapType(StringType(), LongType())),
        StructField("categories", ArrayType(ArrayType(StringType()))),
    ]
)

REVIEWS = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewerName", StringType()),
        StructField("helpful", ArrayType(LongType())),
        StructField("reviewText", StringType()),
        StructField("overall", DoubleType()),
        StructField("summary", StringType()),
        StructField("unixReviewTime", LongType()),
        StructField("reviewTime", StringType()),
    ]
)

TWEET_USER = StructType(
    [
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
        StructField("name", StringType()),
        StructField("followers_count", LongType()),
    ]
)

HASHTAG = StructType(
    [
        StructField("text", StringType()),
        StructField("indices", ArrayType(IntegerType())),
    ]
)

TWEETS = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("timestamp_ms", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("user", TWEET_USER),
        StructField("entities", StructType([StructField("hashtags", ArrayType(HASHTAG))])),
    ]
)

# Flat tweet table written by the tweet ingest.
FLAT_TWEETS = StructType(
    [
        StructField("id", LongType()),
        StructField("ts", TimestampType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("screen_name", StringType()),
        StructField("hashtags", ArrayType(StringType())),
    ]
)

BOOK_PAGES = StructType(_strings("title", "text"))

# A text collection: one row per page (or file), keyed by its document.
CORPUS = StructType(_strings("doc_id", "text"))

NUMBER_BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("values", ArrayType(LongType())),
    ]
)

TABLES: dict[str, StructType] = {
    "companies": COMPANIES,
    "quotes": RAW_QUOTES,
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "tweets": TWEETS,
    "book_pages": BOOK_PAGES,
    "number_batches": NUMBER_BATCHES,
}
