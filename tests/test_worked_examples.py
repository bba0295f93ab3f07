"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import json
import math
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ratingtide.operators.components import component_labels
from ratingtide.operators.deadline import sum_within
from ratingtide.operators.graph import connected_components
from ratingtide.operators.recommend import PRODUCT_PRIOR
from ratingtide.operators.reviews import sample_pairs
from ratingtide.plans import catalog, ingest, learn, market, numeric, reviews, social, text
from ratingtide.plans.cli import main
from ratingtide.schemas import TABLES
from ratingtide.streaming.jobs import PRODUCT_RATINGS
from ratingtide.streaming.upsert import UpsertTable
from ratingtide.streaming import jobs
from tests.compare import assert_same_rows, rows_of

DAY = 86400
T0 = 1357171200  # 2013-01-03, a Thursday


def write_tables(spark, **tables) -> str:
    """A folder with the given tables; rows are dicts, fields left out are null."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        full = [tuple(row.get(c) for c in TABLES[name].names) for row in rows]
        spark.createDataFrame(full, TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def review(asin, day, overall, **more):
    return {"asin": asin, "unixReviewTime": T0 + day * DAY, "overall": overall, "reviewerID": "R", "helpful": [0, 0],
            "reviewTime": f"01 {3 + day}, 2013", **more}


@pytest.fixture(scope="module")
def shop(spark):
    """Two listed companies with one product each, quotes on three days, reviews on three."""
    quotes = [("a.csv", d, c) for d, c in (("2013/01/03", "10"), ("2013/01/04", "11"), ("2013/01/05", "22"))]
    quotes += [("b.csv", d, c) for d, c in (("2013/01/03", "5"), ("2013/01/04", "4"), ("2013/01/05", "2"))]
    return write_tables(
        spark,
        companies=[{"company": "acme", "name": "Acme", "ticker": "A", "quote_file": "a.csv", "exchange": "X"},
                   {"company": "bolt", "name": "Bolt", "ticker": "B", "quote_file": "b.csv", "exchange": "X"}],
        quotes=[{"quote_file": f, "date": d, "close": c, "open": c, "high": c, "low": c, "volume": "1"} for f, d, c in quotes],
        products=[{"asin": "P1", "title": "the acme phone", "price": 200.0, "categories": [["E", "Phones"], ["E", "Phones"]]},
                  {"asin": "P2", "title": "new bolt case", "price": 150.0, "categories": [["E", "Cases"], ["Home", None, "x"]]}],
        reviews=[review("P1", 0, 1.0, reviewText="bad bad phone"), review("P1", 1, 2.0), review("P1", 2, 3.0),
                 review("P1", 2, 5.0, reviewText="good"), review("P2", 0, 4.0), review("P2", 1, 4.0, reviewerID="S")],
    )


def test_company_series_side_by_side(spark, shop):
    wide = market.multi_company_wide(spark, shop, companies=["acme", "bolt"])
    got = sorted((str(r.date)[:10], r.rating_acme, r.close_acme, r.rating_bolt, r.close_bolt) for r in wide.collect())
    assert [g[1:] for g in got] == [(1.0, 10.0, 4.0, 5.0), (2.0, 11.0, 4.0, 4.0)]


def test_company_figures(spark, shop):
    card = {r.company: r for r in market.company_scorecard(spark, shop, companies=["acme", "bolt"]).collect()}
    assert (card["acme"].reviews, card["acme"].avg_rating, card["acme"].products) == (4, 2.75, 1)
    assert (card["acme"].trading_days, card["acme"].mean_close) == (3, pytest.approx(43 / 3))
    assert (card["bolt"].reviews, card["bolt"].mean_close) == (2, pytest.approx(11 / 3))
    # Daily means 1, 2, 4 against closes 10, 11, 22.
    row = {r.company: r for r in market.rating_close_correlation(spark, shop, companies=["acme", "bolt"]).collect()}["acme"]
    x, y = (1 - 7 / 3, 2 - 7 / 3, 4 - 7 / 3), (10 - 43 / 3, 11 - 43 / 3, 22 - 43 / 3)
    want = sum(a * b for a, b in zip(x, y, strict=True)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
    assert (row.n_days, row.correlation) == (3, pytest.approx(want))
    spread = {r.company: r for r in market.company_rating_volatility(spark, shop, companies=["acme"]).collect()}["acme"]
    assert spread.rating_stddev == pytest.approx(math.sqrt(7 / 3))
    assert spread.close_change_stddev == pytest.approx(90 / math.sqrt(2))  # changes of 10 % and 100 %


def test_reviews_by_label_and_examples(spark, shop):
    got = {r.reviewTime: (r.avgRating, r.avgtime) for r in reviews.avg_rating_by_review_time(spark, shop, company="acme").collect()}
    assert got == {"01 3, 2013": (1.0, T0), "01 4, 2013": (2.0, T0 + DAY), "01 5, 2013": (4.0, T0 + 2 * DAY)}
    first = reviews.review_examples(spark, shop, company="acme", n=2).collect()
    assert [(r.asin, r.overall) for r in first] == [("P1", 1.0), ("P1", 2.0)]


def test_review_words_and_skew(spark, shop):
    words = {(r.overall, r["rank"], r.word, r["count"]) for r in text.review_top_words_by_rating(spark, shop).collect()}
    assert words == {(1.0, 1, "bad", 2), (1.0, 2, "phone", 1), (5.0, 1, "good", 1)}
    skew = catalog.review_key_skew(spark, shop).first()
    assert (skew.rows, skew.distinct_keys, skew.max_group, skew.top_key, skew.mean_group) == (6, 2, 4, "P1", 3.0)
    heavy = {r.reviewerID: (r.reviews, r.share, r.heavy) for r in reviews.reviewer_activity_skew(spark, shop, times=1.5).collect()}
    assert heavy == {"R": (5, 5 / 6, True), "S": (1, 1 / 6, False)}


def test_category_tree(spark, shop):
    got = {r.path: (r.products, r.reviews, r.avg_rating) for r in catalog.category_ratings(spark, shop).collect()}
    assert got == {"E": (2, 6, 19 / 6), "E > Phones": (1, 4, 2.75), "E > Cases": (1, 2, 4.0), "Home": (1, 2, 4.0)}


def test_sales_ranks_and_co_purchases(spark):
    folder = write_tables(spark, products=[
        {"asin": "A", "title": "b", "salesRank": {"Music": 999}, "related": {"also_bought": ["C"], "also_viewed": None}},
        {"asin": "A", "title": "a", "salesRank": {"Music": 1000}},
        {"asin": "B", "salesRank": {"Toys": 0}, "related": {"also_bought": ["C", "A"], "also_viewed": None}}])
    got = {(r.category, r.bucket, r["count"]) for r in catalog.sales_rank_histogram_by_category(spark, folder).collect()}
    assert got == {("Music", 0, 1), ("Music", 1, 1), ("Toys", 0, 1)}
    top = catalog.co_purchase_pagerank_top(spark, folder, k=2).orderBy("position").collect()
    assert [(r.position, r.asin, r.title) for r in top] == [(1, "C", None), (2, "A", "a")]


def test_index_and_keywords(spark):
    folder = write_tables(spark, book_pages=[
        {"title": "x", "text": "Sea sea, ship"}, {"title": "x", "text": "sea"}, {"title": "y", "text": "ship"}, {"title": "z", "text": ""}])
    assert {r.word: r.docs for r in text.inverted_index(spark, folder).collect()} == {"sea": ["x"], "sea,": ["x"], "ship": ["x", "y"]}
    postings = {(r.word, r.title, r["count"]) for r in text.inverted_index_postings(spark, folder).collect()}
    assert postings == {("sea", "x", 2), ("sea,", "x", 1), ("ship", "x", 1), ("ship", "y", 1)}
    words = [(r.title, r.position, r.word, r.score) for r in text.book_keywords(spark, folder).orderBy("title", "position").collect()]
    assert words == [("x", 1, "sea", round(3 * math.log(3), 9)), ("x", 2, "ship", round(math.log(1.5), 9)),
                     ("y", 1, "ship", round(math.log(1.5), 9))]


def tweet(number, day, said, tags):
    tags = [{"text": t, "indices": [0, 1]} for t in tags]
    return {"id": number, "timestamp_ms": (T0 + day * DAY) * 1000, "text": said, "entities": {"hashtags": tags}}


def test_tweets_by_day(spark, shop):
    folder = write_tables(spark, tweets=[tweet(1, 0, "acme #go", ["go"]), tweet(1, 0, "acme #go", ["go"]),
                                         tweet(2, 0, "new #ACME and #go", ["ACME", "go"]), tweet(3, 1, "nothing", [])],
                          companies=[{"company": "acme", "name": "Acme", "ticker": "A", "exchange": "X"}])
    days = {(str(r.day), r.hashtag, r["count"]) for r in social.hashtag_counts_by_day(spark, folder).collect()}
    assert ("2013-01-03", "ACME", 1) in days or ("2013-01-03", "acme", 1) in days
    assert [(r.company, str(r.day)) for r in social.brand_mentions_in_tweets(spark, folder).collect()] == [("acme", "2013-01-03")]
    assert social.hashtag_key_skew(spark, folder).first().top_key == "go"


def test_null_lists_count_as_empty_without_ansi_mode(spark):
    folder = write_tables(spark, number_batches=[{"batch_id": 1, "values": None}, {"batch_id": 2, "values": [3, None, 3]}])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = {r.batch_id: (r.n, r.distinct_values, r.min_value, r.total) for r in numeric.batch_integer_stats(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == {1: (0, 0, None, None), 2: (2, 1, 3, 6)}


def test_components_of_a_shuffled_path(spark):
    # Node i of the path has id 617 * i mod 1009, so neighbours' ids are far apart.
    ids = [617 * i % 1009 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    labels = component_labels(edges)
    assert labels.count() == 999 and {r.component for r in labels.select("component").distinct().collect()} == {0}
    nodes = spark.createDataFrame([(i,) for i in [*ids, 5000]], "id long")
    sizes = {(r.component, r.size) for r in connected_components(nodes, edges).select("component", "size").distinct().collect()}
    assert sizes == {(0, 1000), (5000, 1)}


def test_time_limit_cuts_the_sum_short(spark):
    def slow(part, rows):
        time.sleep(0 if part < 2 else 30)
        return rows

    numbers = spark.sparkContext.parallelize(range(8), 8).map(lambda _: 1.0).mapPartitionsWithIndex(slow)
    began = time.time()
    total, low, high, confidence = sum_within(numbers, 4000, 0.9)
    assert time.time() - began < 15
    assert confidence < 1 and low <= total <= high and high > 2


def test_sample_depends_on_rows_alone(spark, sf_small):
    r, p = (spark.read.schema(TABLES[t]).parquet(f"{sf_small}/{t}.parquet") for t in ("reviews", "products"))
    want = rows_of(sample_pairs(r, p, 0.1, seed=3))
    assert want
    assert_same_rows(rows_of(sample_pairs(r.repartition(5), p.repartition(3), 0.1, seed=3)), want)


def test_busy_day_is_written_by_several_tasks(spark):
    folder = write_tables(spark, reviews=[review(f"P{i}", 0, 4.0) for i in range(400)])
    out = tempfile.mkdtemp(prefix="out-") + "/reviews"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ingest.load_reviews(spark, folder, out).count() == 400
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) > 1


@pytest.mark.parametrize("job", ["load_products", "load_reviews", "load_quotes", "load_book_pages", "load_number_batches", "dedupe_reviews"])
def test_load_jobs_keep_their_table_from_the_command_line(spark, sf_tiny, job):
    out = tempfile.mkdtemp(prefix="cli-") + "/table"
    main([job, "--data", sf_tiny, "--output", out])
    rows = spark.read.parquet(out).count()
    assert rows == getattr(ingest, job)(spark, sf_tiny).count() > 0
    if job == "dedupe_reviews":
        main([job, "--data", sf_tiny, "--output", out])
        assert spark.read.parquet(out).count() == rows


def test_raw_files_from_the_command_line(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="raw-")
    lines = {"json": {"asin": "B1", "title": "t", "price": 3.5}, "pairs": [7, [1, None, 2**62]]}
    for name, row in lines.items():
        with open(f"{folder}/{name}.txt", "w") as fh:
            fh.write(json.dumps(row) + "\n")
    os.mkdir(f"{folder}/texts")
    with open(f"{folder}/texts/a.txt", "w") as fh:
        fh.write("one\ntwo")
    main(["load_products", "--data", sf_tiny, "--source", f"{folder}/json.txt", "--format", "json", "--output", f"{folder}/p"])
    assert [(r.asin, r.price) for r in spark.read.parquet(f"{folder}/p").collect()] == [("B1", 3.5)]
    main(["load_number_batches", "--data", sf_tiny, "--source", f"{folder}/pairs.txt", "--format", "pairs", "--output", f"{folder}/n"])
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/n").collect()] == [(7, [1, None, 2**62])]
    main(["load_book_pages", "--data", sf_tiny, "--source", f"{folder}/texts", "--format", "texts", "--output", f"{folder}/b"])
    assert [r.text for r in spark.read.parquet(f"{folder}/b").collect()] == ["one\ntwo"]
    with pytest.raises(ValueError):
        ingest.load_products(spark, sf_tiny, source=folder, fmt="csv")


def test_streams_resume_from_the_run_folder(spark, sf_tiny):
    run = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        main(["product_rating_stream", "--data", sf_tiny, "--run-dir", run, "--output", tempfile.mkdtemp(prefix="out-") + "/o"])
    assert [f for f in os.listdir(f"{run}/table") if f.startswith("batch=")] == ["batch=0"]


def test_compaction_leaves_the_table_as_it_was(spark):
    table = UpsertTable(tempfile.mkdtemp(prefix="upsert-"), ["asin"], PRODUCT_RATINGS, compact_every=2)
    for batch, rows in enumerate([[("A", 1, 5.0, 1)], [("A", 2, 4.0, 2), ("B", 1, 1.0, 1)], [("B", 2, 2.0, 3)]]):
        table.write_batch(spark.createDataFrame(rows, PRODUCT_RATINGS), batch)
    assert "upto=1" in os.listdir(table.path)
    want = {("A", 2, 4.0, 2), ("B", 2, 2.0, 3)}
    assert {tuple(r) for r in table.read(spark).collect()} == want
    table.compact(spark, 2)
    assert {tuple(r) for r in table.read(spark).collect()} == want


def test_rows_dropped_as_too_late_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    for n, day in enumerate((0, 30, 31, 1)):
        made = spark.createDataFrame([tuple(tweet(n, day, "x", ["t"]).get(c) for c in TABLES["tweets"].names)], TABLES["tweets"])
        made.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    stream = jobs.read_arrivals(spark, folder, TABLES["tweets"], max_files_per_trigger=1)
    table = UpsertTable(tempfile.mkdtemp(prefix="upsert-"), ["window_start", "hashtag"], jobs.HOURLY_TAGS)
    query = jobs.upsert_stream(jobs.hourly_tag_counts(stream), table, tempfile.mkdtemp(prefix="ckpt-"))
    with pytest.raises(RuntimeError, match="1 rows arrived too late"):
        jobs.run_until_caught_up(query)


def test_faulty_reviews_are_set_apart(spark, shop):
    folder = write_tables(
        spark, reviews=[review("P", 0, 1.0), review("P", 0, 1.0), review("Q", 1, 1.0, reviewTime="soon")],
        products=[{"asin": "P", "price": 1.0, "related": {"also_bought": ["P", "X", None]}}, {"asin": "P", "price": 2.0}],
        quotes=[{"quote_file": "a.csv", "date": "x"}], companies=[{"company": "c"}], tweets=[],
    )
    out = tempfile.mkdtemp(prefix="faults-") + "/f"
    got = {r.fault: (r.checked, r.faulty) for r in ingest.input_faults_report(spark, folder, out).collect()}
    assert got == {
        "repeated_products": (2, 1), "price_conflicts": (1, 1), "reviews_without_product": (3, 1), "repeated_reviews": (3, 1),
        "review_date_mismatch": (3, 1), "links_without_product": (2, 1), "quotes_without_company": (1, 1),
        "companies_without_quotes": (1, 1), "repeated_tweets": (0, 0)}
    assert {(r.asin, r.fault) for r in spark.read.parquet(out).collect()} == {("Q", "reviews_without_product"), ("Q", "review_date_mismatch")}


def test_raw_sources_are_reconciled_with_their_files(spark, shop):
    folder = tempfile.mkdtemp(prefix="raw-")
    os.mkdir(f"{folder}/books")
    files = {"books/a.txt": "é b", "books/empty.txt": "", "a.csv": "date,close\n2013/01/03,1\n16:00,2\n", "z +.csv": "date,close\n2013/01/03,1\n"}
    for name, body in files.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(body)
    sources = {"books": (f"{folder}/books", "texts"), "quotes": (f"{folder}/*.csv", "csv")}
    rows = ingest.load_raw_files(spark, shop, sources, f"{folder}/out").collect()
    assert [tuple(r) for r in rows] == [("books", 2, 2, 0, 3), ("quotes", 3, 1, 2, None)]
    assert {r.quote_file for r in spark.read.parquet(f"{folder}/out/rejected_quotes").collect()} == {"a.csv", "z +.csv"}


def test_recommended_products_are_the_best_unrated_ones(spark, sf_small):
    out = tempfile.mkdtemp(prefix="recommend-") + "/r"
    later = learn.product_recommender(spark, sf_small, out).toPandas()
    rated = spark.read.parquet(f"{sf_small}/reviews.parquet").filter("overall is not null")
    early = rated.filter(f"unixReviewTime < {learn.TRAIN_BEFORE}").select("reviewerID", "asin", "overall").toPandas()
    error = lambda guess: ((later.overall - guess) ** 2).mean() ** 0.5
    assert error(later.predicted) < 0.99 * error(early.overall.mean())
    n = early.groupby("asin").overall
    effect = (n.sum() - n.count() * early.overall.mean()) / (n.count() + PRODUCT_PRIOR)
    best = sorted(effect.index, key=lambda a: (-round(effect[a], 12), a))
    owned = early.groupby("reviewerID").asin.agg(set)
    found = spark.read.parquet(f"{out}/recommendations").toPandas().sort_values("rank").groupby("reviewerID").asin.agg(list)
    assert set(found.index) == set(owned.index)
    for who, items in found.items():
        want = [a for a in best if a not in owned[who]][:10]
        assert [round(effect[a], 9) for a in items] == [round(effect[a], 9) for a in want] and not set(items) & owned[who]
