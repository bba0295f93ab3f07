"""Jobs without an exact SQL statement: checked against brute force, bounds or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ratingtide.operators import graph, reviews
from ratingtide.plans import catalog, learn, social
from ratingtide.plans import reviews as review_jobs
from ratingtide.plans.common import DEFAULT_COMPANIES
from ratingtide.schemas import PRODUCTS, REVIEWS
from tests.conftest import duck


def _graph_of(products_rows):
    nodes, edges = set(), set()
    for asin, also in products_rows:
        nodes.add(asin)
        for q in also or []:
            if q is None:
                continue
            nodes.add(q)
            if q != asin:
                edges.add((asin, q))
    return sorted(nodes), sorted(edges)


def _pagerank_numpy(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    src = np.array([idx[a] for a, _ in edges], dtype=int)
    dst = np.array([idx[b] for _, b in edges], dtype=int)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        inflow = np.zeros(n)
        np.add.at(inflow, dst, r[src] / out[src])
        nr = (1 - d) / n + d * (inflow + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-16:
            return {k: nr[i] for k, i in idx.items()}
        r = nr
    return {k: r[i] for k, i in idx.items()}


def _product_rows(spark, rows):
    return spark.createDataFrame([(a, "t", 1.0, None, (also, None), None, None) for a, also in rows], PRODUCTS)


SMALL_GRAPH = [
    ("A", ["B", "C", "C"]),
    ("B", ["C"]),
    ("C", ["A"]),
    ("D", ["C", "X", None]),
    ("E", None),
    ("F", ["G"]),
    ("F", ["F"]),
    ("H", []),
]


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = _graph_of(SMALL_GRAPH)
    p = _product_rows(spark, SMALL_GRAPH)
    got = {r.id: r.rank for r in graph.pagerank(graph.co_purchase_nodes(p), graph.co_purchase_edges(p)).collect()}
    want = _pagerank_numpy(nodes, edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-6), k


def test_components_match_union_find(spark):
    nodes, edges = _graph_of(SMALL_GRAPH)
    p = _product_rows(spark, SMALL_GRAPH)
    got = {r.id: (r.component, r.size) for r in graph.connected_components(
        graph.co_purchase_nodes(p), graph.co_purchase_edges(p)).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    assert got == want


def test_components_follow_a_long_chain(spark):
    chain = [(f"n{i:03d}", [f"n{i + 1:03d}"]) for i in range(60)]
    p = _product_rows(spark, chain)
    got = graph.connected_components(graph.co_purchase_nodes(p), graph.co_purchase_edges(p))
    assert {(r.component, r.size) for r in got.collect()} == {("n000", 61)}


def test_pagerank_on_tables_sums_to_one(spark, sf_tiny):
    ranks = catalog.co_purchase_pagerank(spark, sf_tiny)
    total, n = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    assert math.isclose(total, 1.0, rel_tol=1e-9)
    comps = catalog.co_purchase_components(spark, sf_tiny)
    assert comps.count() == n


def test_distinct_reviewers_within_bound(spark, sf_small):
    got = {r.company: r.reviewers for r in review_jobs.distinct_reviewers_approx(spark, sf_small).collect()}
    assert set(got) == set(DEFAULT_COMPANIES)
    names = ", ".join(f"('{c}')" for c in DEFAULT_COMPANIES)
    exact = dict(duck(sf_small).sql(f"""
        WITH names(company) AS (VALUES {names})
        SELECT n.company, count(DISTINCT r.reviewerID) FROM names n
        LEFT JOIN products p ON strpos(lower(p.title), ' ' || n.company || ' ') > 0 AND p.price > 50
        LEFT JOIN reviews r ON r.asin = p.asin AND r.unixReviewTime > 1356998400 AND r.unixReviewTime < 1388534400
        GROUP BY n.company""").fetchall())
    for c, u in exact.items():
        assert abs(got[c] - u) <= 0.06 * u + 1, c


def test_hashtag_users_within_bound(spark, sf_small):
    got = {r.hashtag: r.users for r in social.hashtag_distinct_users_approx(spark, sf_small).collect()}
    exact = dict(duck(sf_small).sql("""
        SELECT h.text, count(DISTINCT u) FROM (
          SELECT unnest(entities.hashtags) AS h, t."user".screen_name AS u FROM tweets t)
        WHERE h.text IS NOT NULL GROUP BY h.text""").fetchall())
    assert set(got) == set(exact)
    for tag, u in exact.items():
        assert abs(got[tag] - u) <= 0.06 * u + 1, tag


def test_price_quantiles_within_rank_bound(spark, sf_small):
    got = catalog.product_price_quantiles(spark, sf_small).collect()
    prices = sorted(p for (p,) in duck(sf_small).sql("SELECT price FROM products WHERE price IS NOT NULL").fetchall())
    n = len(prices)
    assert [r.q for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in got:
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.price]
        assert ranks, r
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_price_quantiles_without_prices_are_null(spark):
    p = spark.createDataFrame([("A", "t", None, None, None, None, None)], PRODUCTS)
    from ratingtide.operators.catalog import price_quantiles

    assert [r.price for r in price_quantiles(p).collect()] == [None] * 5


def test_review_sample_is_repeatable_and_near_its_fraction(spark, sf_small):
    population = Counter(tuple(r) for r in review_jobs.company_reviews(spark, sf_small).collect())
    n = sum(population.values())
    for f in (0.2, 0.5):
        first = Counter(tuple(r) for r in review_jobs.review_sample(spark, sf_small, fraction=f, seed=3).collect())
        again = Counter(tuple(r) for r in review_jobs.review_sample(spark, sf_small, fraction=f, seed=3).collect())
        assert first == again
        assert all(first[k] <= population[k] for k in first)
        size = sum(first.values())
        assert abs(size - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert review_jobs.review_sample(spark, sf_small, fraction=0.0).count() == 0
    assert review_jobs.review_sample(spark, sf_small, fraction=1.0).count() == n


def test_sample_draws_repeated_rows_independently(spark):
    # Made-up rows: one review repeated 400 times for one product.
    rows = [("R", "A", None, [0, 0], "t", 5.0, "s", 1357000000, "x")] * 400
    r = spark.createDataFrame(rows, REVIEWS)
    p = spark.createDataFrame([("A", "acme", 200.0, None, None, None, None)], PRODUCTS)
    kept = reviews.sample_pairs(r, p, 0.5, seed=11).count()
    assert 120 < kept < 280


def test_time_limited_count_is_exact_when_time_allows(spark, sf_small):
    row = review_jobs.count_ratings_within_time_limit(spark, sf_small, timeout_ms=600_000).first()
    exact = review_jobs.count_ratings(spark, sf_small).first()["count"]
    assert row["count"] == exact
    assert row.low <= exact <= row.high


def test_sentiment_accuracy_on_later_reviews(spark, sf_small):
    scored = learn.rating_from_review_text(spark, sf_small)
    stats = scored.agg(
        F.avg(((F.col("overall") >= 4) == F.col("predicted_positive")).cast("double")).alias("accuracy"),
        F.avg((F.col("overall") >= 4).cast("double")).alias("positive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    later = duck(sf_small).sql(
        "SELECT count(*) FROM reviews WHERE overall IS NOT NULL AND unixReviewTime >= 1420070400"
    ).fetchall()[0][0]
    assert stats.n == later
    assert stats.accuracy >= 0.85
    assert stats.accuracy > max(stats.positive, 1 - stats.positive)


def test_components_of_a_hub(spark):
    # A hub linked to every other node, plus a separate pair.
    rows = [("hub", [f"s{i:03d}" for i in range(300)]), ("x", ["y"])]
    p = _product_rows(spark, rows)
    got = graph.connected_components(graph.co_purchase_nodes(p), graph.co_purchase_edges(p))
    sizes = {r.id: (r.component, r.size) for r in got.collect()}
    assert sizes["hub"] == ("hub", 301) and sizes["s150"] == ("hub", 301)
    assert sizes["x"] == ("x", 2) and sizes["y"] == ("x", 2)
