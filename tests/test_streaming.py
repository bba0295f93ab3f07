"""Streaming jobs resume after a stop without losing or double counting rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ratingtide.plans import streams
from ratingtide.schemas import COMPANIES, PRODUCTS, REVIEWS, TWEETS
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

DAY = 86400
T0 = 1356998400


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _review(asin, overall, t):
    return ("R", asin, None, [0, 0], "fine", overall, "s", t, "x")


def _tweet(i, ms, user, tags):
    return (i, "x", ms, " ".join("#" + t for t in tags), "en", (1, user, None, None) if user else None,
            ([(t, [0, 1]) for t in tags],))


def test_product_ratings_resume_and_count_late_and_repeated_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-reviews-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    landing = f"{base}/reviews.parquet"
    first = [_review("A", 5.0, T0), _review("B", 1.0, T0 + DAY)]
    _land(spark, first, REVIEWS, landing)
    out1 = {r.asin: (r.reviews, r.avgRating) for r in streams.product_rating_stream(spark, base, run).collect()}
    assert out1 == {"A": (1, 5.0), "B": (1, 1.0)}
    # A late review (300 days old), a repeated delivery and a null rating arrive later.
    second = [_review("A", 3.0, T0 - 300 * DAY), _review("B", 1.0, T0 + DAY), _review("B", None, T0 + 2 * DAY)]
    _land(spark, second, REVIEWS, landing)
    out2 = streams.product_rating_stream(spark, base, run)
    got = {r.asin: (r.reviews, r.avgRating, r.last_review) for r in out2.collect()}
    assert got == {"A": (2, 4.0, T0), "B": (3, 1.0, T0 + 2 * DAY)}
    # Running again with nothing new changes nothing.
    again = {r.asin: (r.reviews, r.avgRating, r.last_review) for r in streams.product_rating_stream(spark, base, run).collect()}
    assert again == got


def test_company_daily_rating_updates_days_in_place(spark):
    base = tempfile.mkdtemp(prefix="stream-company-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    products = [("A", "x zentora y", 60.0, None, None, None, None), ("A", "x zentora y", 60.0, None, None, None, None),
                ("B", "zentora only", 60.0, None, None, None, None)]
    spark.createDataFrame(products, PRODUCTS).write.parquet(f"{base}/products.parquet")
    _land(spark, [_review("A", 4.0, T0), _review("B", 1.0, T0)], REVIEWS, f"{base}/reviews.parquet")
    streams.streaming_company_daily_rating(spark, base, run_dir=run).collect()
    _land(spark, [_review("A", 2.0, T0 + 3600), _review("A", 5.0, T0 - 500 * DAY)], REVIEWS, f"{base}/reviews.parquet")
    out = {r.date.isoformat(): (r.reviews, r.avgRating) for r in
           streams.streaming_company_daily_rating(spark, base, run_dir=run).collect()}
    assert out == {"2013-01-01": (4, 3.0), "2011-08-20": (2, 5.0)}


def test_tweet_streams_count_each_tweet_once(spark):
    base = tempfile.mkdtemp(prefix="stream-tweets-")
    landing = f"{base}/tweets.parquet"
    h = 3_600_000
    ms0 = T0 * 1000
    first = [_tweet(1, ms0, "ann", ["Tech", "tech"]), _tweet(2, ms0 + 10, "bob", ["Tech"])]
    _land(spark, first, TWEETS, landing)
    hourly_run, users_run, ingest_run = (tempfile.mkdtemp(prefix="stream-run-") for _ in range(3))
    streams.trending_hashtags_hourly_stream(spark, base, hourly_run).collect()
    streams.user_tweet_counts_stream(spark, base, users_run).collect()
    streams.load_tweets(spark, base, ingest_run).collect()
    # A repeated delivery, a tweet two days late and one with no user arrive next.
    second = [_tweet(2, ms0 + 10, "bob", ["Tech"]), _tweet(3, ms0 + 50 * h, "ann", ["tech"]),
              _tweet(4, ms0 + 2 * h, "ann", ["Tech"]), _tweet(5, ms0 + 2 * h, None, ["Tech"])]
    _land(spark, second, TWEETS, landing)
    hourly = streams.trending_hashtags_hourly_stream(spark, base, hourly_run)
    hours = hourly.select(F.hour("window_start").alias("h"), F.dayofmonth("window_start").alias("d"), "hashtag", "count")
    got = sorted((r.h, r.d, r.hashtag, r["count"]) for r in hours.collect())
    assert got == [(0, 1, "Tech", 2), (0, 1, "tech", 1), (2, 1, "Tech", 2), (2, 3, "tech", 1)]
    users = {r.screen_name: r.tweets for r in streams.user_tweet_counts_stream(spark, base, users_run).collect()}
    assert users == {"ann": 3, "bob": 1}
    flat = streams.load_tweets(spark, base, ingest_run)
    assert flat.count() == 6
    assert flat.filter(F.col("id") == 1).first().hashtags == ["Tech", "tech"]


def test_stream_results_equal_batch_results_on_the_tables(spark, sf_tiny):
    run = tempfile.mkdtemp(prefix="stream-run-")
    actual = rows_of(streams.product_rating_stream(spark, sf_tiny, run))
    assert_same_rows(actual, duck(sf_tiny).sql(streams.PRODUCT_RATING_STREAM_SQL).fetchall())


def test_tweets_before_reviews_whichever_side_comes_first(spark):
    """Made-up reviews and tweets of two companies, with late and repeated rows on both sides."""
    base, run = tempfile.mkdtemp(prefix="stream-both-"), tempfile.mkdtemp(prefix="stream-run-")
    spark.createDataFrame([("acme", "Acme", "A", None, "X"), ("bolt", "Bolt", "B", None, "X")], COMPANIES).write.parquet(f"{base}/companies.parquet")
    titles = [("A", "the acme phone"), ("A", "the acme phone"), ("B", "one bolt and acme case"), ("C", "acme")]
    spark.createDataFrame([(a, t, 60.0, None, None, None, None) for a, t in titles], PRODUCTS).write.parquet(f"{base}/products.parquet")

    def tweet(i, day, text):
        return (i, "x", (T0 + day * DAY) * 1000 + 5, text, "en", None, None)

    arrivals = [
        ([_review("A", 4.0, T0 + 8 * DAY)], [tweet(1, 1, "I like #Acme!"), tweet(2, 0, "acme acme"), tweet(3, 8, "bolt")]),
        ([_review("B", 4.0, T0 + 9 * DAY), _review("B", 4.0, T0 + 9 * DAY), _review("C", 1.0, T0 + 8 * DAY)],
         [tweet(1, 1, "I like #Acme!"), tweet(4, 7, "acme and bolt")]),
        ([_review("A", 1.0, T0 - 400 * DAY)], [tweet(5, -401, "acme"), tweet(6, 2, "late acme")]),
    ]
    for reviews, tweets in arrivals:
        _land(spark, reviews, REVIEWS, f"{base}/reviews.parquet")
        _land(spark, tweets, TWEETS, f"{base}/tweets.parquet")
        found = rows_of(streams.tweets_before_reviews_stream(spark, base, run_dir=run))
    assert {(r[0], str(r[1]), r[2], r[3]) for r in found} == {
        ("acme", "2013-01-09", 2, 3), ("acme", "2013-01-10", 2, 2), ("bolt", "2013-01-10", 2, 2), ("acme", "2011-11-28", 2, 1)}
