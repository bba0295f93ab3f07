"""Physical-plan properties and cross-job invariants."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date
from ratingtide.operators import reviews as review_ops
from ratingtide.operators import text as text_ops
from ratingtide.plans import catalog, market, numeric, reviews, social, text
from ratingtide.plans.registry import JOBS
from ratingtide.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

# Jobs whose plans run Python by design: the time-limited count (an RDD action).
PYTHON_BY_DESIGN = {"count_ratings_within_time_limit"}
# Jobs that run work while being built (streams, writes, iterations); their plans are checked elsewhere.
EAGER = {
    "load_products", "load_reviews", "load_quotes", "load_book_pages", "load_number_batches", "dedupe_reviews",
    "load_tweets", "product_rating_stream", "streaming_company_daily_rating", "trending_hashtags_hourly_stream",
    "user_tweet_counts_stream", "co_purchase_pagerank", "co_purchase_components", "global_sort",
    "rating_from_review_text", "index_book_words", "load_raw_files", "summarise_hashtags", "catalogue_merge", "company_study",
    "tweets_before_reviews_stream",
}


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - PYTHON_BY_DESIGN - EAGER))
def test_no_python_in_plans(spark, sf_tiny, name):
    plan = plan_of(JOBS[name](spark, sf_tiny), "simple")
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_one_review_scan_for_several_companies(spark, sf_tiny):
    plan = plan_of(market.multi_company_series(spark, sf_tiny))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "reviews.parquet" in line]
    assert len(scans) == 1


def test_review_window_reaches_the_scan(spark, sf_tiny):
    plan = plan_of(reviews.avg_rating_by_day(spark, sf_tiny))
    assert "GreaterThan(unixReviewTime,1356998400)" in plan
    assert "LessThan(unixReviewTime,1388534400)" in plan
    assert "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint>" in plan


@pytest.mark.parametrize("job", [text.top_words, social.top_hashtags, social.top_users,
                                 catalog.most_co_purchased_product])
def test_top_k_is_a_take_ordered_plan(spark, sf_tiny, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, sf_tiny))


def test_period_counts_sum_to_the_total(spark, sf_small):
    total = reviews.count_ratings(spark, sf_small).first()["count"]
    for job in (reviews.review_count_by_day, reviews.review_count_by_week, reviews.review_count_by_month):
        assert job(spark, sf_small).agg(F.sum("count")).first()[0] == total


def test_daily_means_weighted_by_rated_pairs_give_the_overall_mean(spark, sf_small):
    products = read_table(spark, sf_small, "products")
    r = review_ops.in_window(read_table(spark, sf_small, "reviews"))
    listings = review_ops.listings_per_asin(review_ops.matching_products(products, "zentora"))
    daily = review_ops.pair_totals(r, listings, [epoch_to_date("unixReviewTime").alias("date")])
    weighted = daily.agg(F.sum("rating_sum") / F.sum("rated")).first()[0]
    overall = reviews.avg_rating_overall(spark, sf_small).first().avgRating
    assert weighted == pytest.approx(overall, rel=1e-12)


def test_top_words_is_a_prefix_of_sorted_word_count(spark, sf_small):
    top = [(r.word, r["count"]) for r in text.top_words(spark, sf_small).orderBy("rank").collect()]
    counts = sorted(((r.word, r["count"]) for r in text.word_count(spark, sf_small).collect()),
                    key=lambda wc: (-wc[1], wc[0]))
    assert top == counts[: len(top)]


def test_global_sort_ends_with_the_maximum(spark, sf_small):
    last = numeric.global_sort(spark, sf_small).orderBy(F.col("pos").desc()).first()
    assert last.value == numeric.global_max(spark, sf_small).first().max_value


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    corpus = text.book_corpus(spark, sf_small)
    assert_same_rows(rows_of(text_ops.word_count(corpus.repartition(7))), rows_of(text_ops.word_count(corpus)))
    assert_same_rows(rows_of(text_ops.common_words(corpus.repartition(3))), rows_of(text_ops.common_words(corpus)))
