"""Hand-built rows for the semantic decisions of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date, period_key
from ratingtide.functions.text import hashtag_tokens, letter_words, tokens
from ratingtide.operators import catalog, market, numeric, ranking, reviews, text
from ratingtide.schemas import BOOK_PAGES, NUMBER_BATCHES, PRODUCTS, RAW_QUOTES, REVIEWS

DAY = 86400
JAN_1_2013 = 1356998400


def products_df(spark, rows):
    full = [(a, t, p, None, None, None, None) for a, t, p in rows]
    return spark.createDataFrame(full, PRODUCTS)


def reviews_df(spark, rows):
    """rows: (asin, overall, unixReviewTime)."""
    full = [("R1", a, None, [0, 0], "text", o, "s", t, "x") for a, o, t in rows]
    return spark.createDataFrame(full, REVIEWS)


def test_review_window_is_exclusive_and_quote_window_inclusive(spark):
    begin, end = JAN_1_2013, JAN_1_2013 + 10 * DAY
    r = reviews_df(spark, [("A", 5.0, begin), ("A", 4.0, begin + DAY), ("A", 3.0, end)])
    kept = reviews.in_window(r, begin, end).collect()
    assert [row.overall for row in kept] == [4.0]
    q = spark.createDataFrame(
        [(dt.date(2013, 1, 1), 1.0), (dt.date(2013, 1, 5), 2.0), (dt.date(2013, 1, 11), 3.0), (dt.date(2013, 1, 12), 4.0)],
        "date date, close double",
    )
    assert sorted(r.close for r in market.select_stock(q, begin, end).collect()) == [1.0, 2.0, 3.0]


def test_word_and_substring_matching(spark):
    p = products_df(
        spark,
        [("1", "Acme Phone", 200.0), ("2", "New ACME Phone", 200.0), ("3", "Case for Acme", 200.0),
         ("4", "Big Acmeter X", 200.0), ("5", None, 200.0)],
    )
    word = {r.asin for r in reviews.select_products(p, "acme", 50.0).collect()}
    anywhere = {r.asin for r in reviews.select_products_substring(p, "acme").collect()}
    assert word == {"2"}
    assert anywhere == {"1", "2", "3", "4"}


def test_company_name_is_literal(spark):
    p = products_df(spark, [("1", "the a.b thing", 200.0), ("2", "the axb thing", 200.0)])
    assert {r.asin for r in reviews.select_products(p, "a.b", 50.0).collect()} == {"1"}


def test_price_floor_is_strict_and_null_never_matches(spark):
    p = products_df(spark, [("1", "x acme y", 50.0), ("2", "x acme y", 50.01), ("3", "x acme y", None)])
    assert {r.asin for r in reviews.select_products(p, "acme", 50.0).collect()} == {"2"}


def test_period_keys(spark):
    df = spark.createDataFrame(
        [(dt.date(2013, 1, 2),), (dt.date(2013, 12, 30),), (dt.date(2014, 1, 2),)], "d date"
    )
    assert df.select(period_key("d", "week").alias("k")).distinct().count() == 1
    assert df.select(period_key("d", "month").alias("k")).distinct().count() == 2
    assert df.select(period_key("d", "year_month").alias("k")).distinct().count() == 3
    days = spark.createDataFrame([(dt.date(2013, 1, d),) for d in (9, 10, 29, 30)], "d date")
    keys = [r.k for r in days.select(period_key("d", "10days").alias("k")).orderBy("k").collect()]
    assert keys == ["2013-01-0", "2013-01-1", "2013-01-2", "2013-01-3"]


def test_bad_parameters_raise(spark, sf_tiny):
    from ratingtide.plans import market as market_jobs
    from ratingtide.plans import reviews as review_jobs

    with pytest.raises(ValueError):
        period_key(F.col("d"), "fortnight")
    with pytest.raises(ValueError):
        review_jobs.review_count(spark, sf_tiny, timeframe="10day")
    with pytest.raises(ValueError):
        review_jobs.review_sample(spark, sf_tiny, fraction=20)
    with pytest.raises(ValueError):
        market_jobs.stock_history(spark, sf_tiny, company="no-such-company")


def test_listing_twice_weighs_twice_but_joins_once(spark):
    p = products_df(spark, [("A", "x acme y", 60.0), ("A", "x acme y", 60.0), ("B", "x acme y", 60.0)])
    t = JAN_1_2013 + DAY
    r = reviews_df(spark, [("A", 5.0, t), ("B", 2.0, t)])
    matched = reviews.matching_products(p, "acme", 50.0)
    assert reviews.overall_rating(r, matched).first().avgRating == pytest.approx(4.0)
    assert reviews.count_pairs(r, matched).first()["count"] == 3


def test_null_ratings_count_but_do_not_average(spark):
    p = products_df(spark, [("A", "x acme y", 60.0)])
    t = JAN_1_2013 + DAY
    r = reviews_df(spark, [("A", None, t), ("A", 4.0, t)])
    matched = reviews.matching_products(p, "acme", 50.0)
    row = reviews.rating_by_period(r, matched, "day").first()
    assert (row.pairs, row.avgRating) == (2, 4.0)
    empty = reviews.overall_rating(r.filter("false"), matched).first()
    assert empty.avgRating is None
    assert reviews.count_pairs(r.filter("false"), matched).first()["count"] == 0


def test_weekend_review_is_absent_by_day_but_in_its_week(spark):
    saturday = 1357948800  # 2013-01-12
    monday = saturday + 2 * DAY
    p = products_df(spark, [("A", "x acme y", 60.0)])
    r = reviews_df(spark, [("A", 1.0, saturday), ("A", 5.0, monday)])
    ratings = market.company_ratings(
        r, reviews.listings_per_asin(reviews.matching_products(p, "acme", 50.0)).withColumn("company", F.lit("acme"))
    )
    q = spark.createDataFrame(
        [("acme", dt.date(2013, 1, 11), 10.0), ("acme", dt.date(2013, 1, 14), 20.0)],
        "company string, date date, close double",
    )
    daily = market.rating_vs_close(ratings, q, "day", ["company"]).collect()
    assert [(r.date, r.avgRating, r.close) for r in daily] == [(dt.date(2013, 1, 14), 5.0, 20.0)]
    weekly_ratings = market.company_ratings(
        r, reviews.listings_per_asin(reviews.matching_products(p, "acme", 50.0)).withColumn("company", F.lit("acme")),
        "week",
    )
    weekly = market.rating_vs_close(weekly_ratings, q, "week", ["company"]).orderBy("date").collect()
    assert [(w.date, w.avgRating, w.close) for w in weekly] == [(2, 1.0, 10.0), (3, 5.0, 20.0)]


def test_title_naming_two_companies_counts_for_both(spark):
    p = products_df(spark, [("A", "a acme and zeta b", 60.0)])
    listings = market.company_matches(spark, p, ["acme", "zeta"], 50.0)
    assert sorted((r.company, r.listings) for r in listings.collect()) == [("acme", 1), ("zeta", 1)]


def test_percent_change_alignment_and_zero_base(spark):
    series = spark.createDataFrame(
        [(dt.date(2013, 1, d), 4.0, c) for d, c in ((1, 100.0), (2, 110.0), (3, 0.0), (4, 5.0))],
        "date date, avgRating double, close double",
    )
    out = market.pct_change_series(series).orderBy("date").collect()
    assert [r.close_change for r in out] == [pytest.approx(10.0), pytest.approx(-100.0), None]
    assert [r.date.day for r in out] == [1, 2, 3]


def test_percent_change_keeps_smallest_close_per_date(spark):
    series = spark.createDataFrame(
        [(dt.date(2013, 1, 1), 4.0, 12.0), (dt.date(2013, 1, 1), 4.0, 10.0), (dt.date(2013, 1, 2), 2.0, 11.0)],
        "date date, avgRating double, close double",
    )
    row = market.pct_change_series(series).first()
    assert (row.close, row.close_change, row.rating_change) == (10.0, pytest.approx(10.0), pytest.approx(-50.0))


def test_quote_parsing_drops_intraday_and_cleans_volumes(spark):
    raw = spark.createDataFrame(
        [("f.csv", "09:30", "1.00", "1,200", "1", "1", "1"),
         ("f.csv", "2013/01/02", "88.4900", "1,200", "1", "2", "0.5"),
         ("f.csv", "2013/01/03", "", "1200.0000", "1", "2", "0.5")],
        RAW_QUOTES,
    )
    out = market.parse_quote_lines(raw).orderBy("date").collect()
    assert [r.volume for r in out] == [1200, 1200]
    assert [r.close for r in out] == [88.49, None]


def test_common_words_letters_only(spark):
    corpus = spark.createDataFrame([("a", "Don't stop 42"), ("b", "dont GO 7")], "doc_id string, text string")
    assert [r.word for r in text.common_words(corpus).collect()] == ["dont"]
    wordless = spark.createDataFrame([("a", "dont"), ("b", "dont"), ("c", "42 !!")], "doc_id string, text string")
    assert text.common_words(wordless).count() == 0


def test_tokens_split_on_all_white_space(spark):
    # Made-up text with a no-break space, a tab, a newline and accents.
    df = spark.createDataFrame([("  \tÉté ÉTÉ  x\ny ",)], "t string")
    assert df.select(tokens("t").alias("w")).first().w == ["été", "été", "x", "y"]
    assert df.select(letter_words("t").alias("w")).first().w == ["été", "été", "x", "y"]


def test_raw_hashtags_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("#Tag #tag #tag! a#b #",)], "text string")
    got = sorted(r[0] for r in df.select(F.explode(hashtag_tokens("text"))).collect())
    assert got == ["#", "#Tag", "#tag", "#tag!"]


def test_top_k_ties_go_to_smaller_key(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "word string, count bigint")
    out = ranking.top_k(counts, "count", "word", 2).collect()
    assert [(r["rank"], r.word) for r in out] == [(1, "c"), (2, "a")]


def test_epoch_dates_ignore_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1357084800,)], "t bigint")
        assert df.select(epoch_to_date("t").alias("d")).first().d == dt.date(2013, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_winner_missing_from_catalogue(spark):
    p = spark.createDataFrame(
        [("A", "t", 1.0, None, (["Z", "B"], None), None, None), ("B", "t", 1.0, None, (["Z"], None), None, None)],
        PRODUCTS,
    )
    assert [(r.asin, r["count"]) for r in catalog.most_co_purchased(p).collect()] == [("Z", 2)]
    assert catalog.most_co_purchased_record(p).count() == 0
    flags = {r.asin: r.in_catalogue for r in catalog.co_purchase_counts(p).collect()}
    assert flags == {"Z": False, "B": True}


def test_sales_rank_buckets(spark):
    rows = [(str(i), "t", 1.0, None, None, {"Music": r} if r is not None else None, None)
            for i, r in enumerate([0, 999, 1000, 3000, None])]
    p = spark.createDataFrame(rows, PRODUCTS)
    out = sorted((r.bucket, r["count"]) for r in catalog.sales_rank_histogram(p).collect())
    assert out == [(0, 2), (1, 1), (3, 1)]


def test_global_sort_and_max(spark):
    b = spark.createDataFrame([(1, [3, -1]), (2, [3])], NUMBER_BATCHES)
    assert [(r.pos, r.value) for r in numeric.global_sort(b).orderBy("pos").collect()] == [(1, -1), (2, 3), (3, 3)]
    assert numeric.global_max(b).first().max_value == 3


def test_global_sort_keeps_64_bits_and_splits_a_hot_value(spark):
    big = 2**62 + 1
    b = spark.createDataFrame([(i, [7] * 50 + ([big, -big] if i == 0 else [])) for i in range(40)], NUMBER_BATCHES)
    out = numeric.global_sort(b.repartition(5)).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 2003))
    assert out[0].value == -big and out[-1].value == big


def test_vocabulary_stats_counts_empty_pages(spark):
    pages = spark.createDataFrame([("b", "a b a"), ("b", ""), ("c", "   ")], BOOK_PAGES)
    corpus = pages.select(F.col("title").alias("doc_id"), "text")
    stats = {r.doc_id: (r.pages, r.tokens, r.distinct_words) for r in text.vocabulary_stats(corpus).collect()}
    assert stats == {"b": (2, 3, 2), "c": (1, 0, 0)}


def test_pair_totals_agree_with_and_without_broadcast(spark, sf_small):
    from ratingtide.sources.tables import read_table
    from tests.compare import assert_same_rows, rows_of

    r = reviews.in_window(read_table(spark, sf_small, "reviews"))
    listings = reviews.listings_per_asin(reviews.matching_products(read_table(spark, sf_small, "products"), "zentora"))
    key = [period_key(epoch_to_date("unixReviewTime"), "week").alias("date")]
    for keys, with_time in ((key, False), ([F.col("reviewTime")], True), ([], False)):
        small = reviews.pair_totals(r, listings, keys, with_time=with_time, broadcast=True)
        large = reviews.pair_totals(r, listings, keys, with_time=with_time, broadcast=False)
        assert_same_rows(rows_of(small), rows_of(large.select(*small.columns)))
    joined = reviews.company_reviews(r, reviews.select_products(read_table(spark, sf_small, "products"), "zentora"))
    shuffled = reviews.company_reviews(
        r, reviews.select_products(read_table(spark, sf_small, "products"), "zentora"), max_broadcast_rows=0
    )
    assert_same_rows(rows_of(joined), rows_of(shuffled))


def test_span_join_matches_like_word_search(spark):
    from ratingtide.schemas import COMPANIES

    titles = ["Acme Phone", "New ACME Phone", "Case for Acme", "big acme  acme x", None, "x big co y",
              "x big  co y", "x acme", " acme ", "x\tacme y"]
    p = products_df(spark, [(str(i), t, 200.0) for i, t in enumerate(titles)])
    names = ["acme", "big co", "big  co"]
    c = spark.createDataFrame([(n, n, n, None, "X") for n in names], COMPANIES)
    got = sorted((r.asin, r.company, r.listings) for r in market.all_company_matches(p, c).collect())
    want = sorted((str(i), n, 1) for i, t in enumerate(titles) if t for n in names if f" {n} " in t.lower())
    assert got == want
