"""Misspelt names, bundles, changes of level and sessions against plain versions on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingtide.operators import bundles, levels, sessions, spelling
from ratingtide.operators.bootstrap import correlation_interval, correlation_intervals
from ratingtide.operators.forecast import close_forecasts
from ratingtide.operators.heavy import daily_summaries, leading_hashtags
from ratingtide.operators.triangles import triangle_counts
from ratingtide.schemas import REVIEWS, TWEETS

T0 = 1357171200


def test_misspelt_names_are_one_edit_away(spark):
    names = spark.createDataFrame([("zentora",), ("Élan",), ("vexa",), ("vexas",), ("a",), (None,), ("",)], "company string")
    titles = [
        ("P1", "Zetora ZENTORA zentorra zentoar, zenmora-zentors"), ("P1", "zetora"), ("P2", "elan élans vex vexas vexo"), ("P3", None),
        ("P4", "x " + "y" * 5000), ("P5", ""),
    ]
    found = spelling.misspelt_names(spark.createDataFrame(titles, "asin string, title string"), names).collect()
    assert sorted(tuple(r) for r in found) == sorted([
        ("P1", "zetora", "zentora"), ("P1", "zentorra", "zentora"), ("P1", "zenmora", "zentora"), ("P1", "zentors", "zentora"),
        ("P2", "elan", "Élan"), ("P2", "élans", "Élan"), ("P2", "vex", "vexa"), ("P2", "vexo", "vexa"), ("P4", "x", "a"),
    ])


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 1.0])
def test_bundles_equal_a_count_of_all_subsets(spark, share):
    rng = random.Random(1)
    lists = [[rng.choice("abcdefg") for _ in range(rng.randrange(7))] for _ in range(40)] + [["x", "y", "z"]] * 3
    rows = [(f"P{i % 41}", (items + [None],)) for i, items in enumerate(lists)] + [("Q", None), ("R", (None,))]
    products = spark.createDataFrame(rows, "asin string, related struct<also_bought: array<string>>")
    held = {}
    for asin, related in rows:
        held.setdefault(asin, set()).update(x for x in (related and related[0]) or [] if x)
    held = [items for items in held.values() if items]
    least = max(3, math.ceil(share * len(held) - 1e-9))
    want = {}
    for n in range(2, 8):
        for group in itertools.combinations("abcdefgxyz", n):
            count = sum(set(group) <= items for items in held)
            if count >= least:
                want[group] = count
    found = bundles.frequent_bundles(bundles.baskets(products), share).collect()
    assert {tuple(r.products): r.baskets for r in found} == want and len(found) == len(want)


def test_no_baskets_no_bundles(spark):
    none = spark.createDataFrame([], "asin string, items array<string>")
    assert bundles.frequent_bundles(none).count() == 0


def plain_runs(values: list[float]) -> list[tuple[int, int]]:
    """The cheapest of all cuts; of those equal to nine digits, the one whose last run is longest, and so on back."""
    n, spread = len(values), lambda x: sum((v - sum(x) / len(x)) ** 2 for v in x)
    fixed = 2 * spread(values) / n * math.log(n)
    cuts = []
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        runs = list(itertools.pairwise((0, *inner, n)))
        cuts.append((sum(spread(values[a:b]) + fixed for a, b in runs), runs))
    best = min(cuts)[0]
    return min((runs for cost, runs in cuts if math.isclose(cost, best, rel_tol=1e-9, abs_tol=1e-15)), key=lambda runs: [a for a, _ in runs[::-1]])


def test_runs_equal_the_cheapest_of_all_cuts():
    rng = random.Random(2)
    series = [[rng.choice([1.0, 1.5, 2.0, 9.0]) for _ in range(rng.randrange(1, 11))] for _ in range(80)]
    for values in [*series, [0.1] * 9, [5.0], [1.0, 2.0], [0.0] * 5 + [1.0] * 5]:
        assert levels.best_runs(np.array(values)) == plain_runs(values)


def test_planted_changes_of_level_are_found(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(level, 0.3, n) for level, n in ((3.0, 200), (4.0, 150), (3.5, 250))])
    day = lambda i: dt.date(2013, 1, 1) + dt.timedelta(days=i)
    rows = [("acme", "rating", day(i), float(v)) for i, v in enumerate(values)] + [("acme", "rating", day(900), None), ("bolt", "close", day(0), None)]
    rng.shuffle(rows := rows)
    found = levels.level_runs(spark.createDataFrame(rows, "company string, series string, date date, value double")).orderBy("first_date").collect()
    assert [r.days for r in found] == pytest.approx([200, 150, 250], abs=6)
    assert sum(r.days for r in found) == 600 and found[-1].last_date == day(599)
    assert [r.mean for r in found] == pytest.approx([3.0, 4.0, 3.5], abs=0.1)


@pytest.mark.parametrize("pause", [1, 5, 100])
def test_sessions_equal_a_plain_walk(spark, pause):
    rng = random.Random(pause)
    rows = [(who, rng.choice("PQR"), T0 + rng.randrange(400), rng.choice([1.0, 4.0, None]), rng.choice(["x", None])) for who in "AAAB" for _ in range(60)]
    rows += rows[:20] + [("C", "P", -3, 2.0, "before the epoch"), ("C", "P", -3 + pause, 2.0, ""), ("C", "P", -2 + 2 * pause, 2.0, "")]
    full = [tuple({"reviewerID": w, "asin": a, "unixReviewTime": t, "overall": o, "summary": s}.get(c) for c in REVIEWS.names) for w, a, t, o, s in rows]
    want = []
    for who in "ABC":
        session = []
        for row in [*sorted((r for r in set(rows) if r[0] == who), key=lambda r: r[2]), None]:
            if session and (row is None or row[2] - session[-1][2] > pause):
                rated = [r[3] for r in session if r[3] is not None]
                want.append((who, len(session), len({r[1] for r in session}), sum(rated) / len(rated) if rated else None))
                session = []
            session.append(row)
    found = sessions.reviewer_sessions(spark.createDataFrame(full, REVIEWS), pause)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.reviewerID, r.reviews, r.products, r.avg_rating) for r in found.collect()), key=key) == sorted(want, key=key)


def test_triangles_equal_a_look_at_every_three_nodes(spark):
    """One node is linked to all others, so it has most of the links."""
    rng = random.Random(6)
    nodes = [f"n{i}" for i in range(25)]
    edges = [(a, b) for a, b in itertools.permutations(nodes, 2) if rng.random() < 0.12] + [("hub", n) for n in nodes]
    odd = [("n1", "n1"), (None, "n1"), ("n2", None), ("far", "away"), *edges[:9]]
    links = {frozenset(e) for e in [*edges, ("far", "away")]}
    want = {n: [sum(n in e for e in links), 0] for n in set().union(*links)}
    for three in itertools.combinations(want, 3):
        if all(frozenset(pair) in links for pair in itertools.combinations(three, 2)):
            for n in three:
                want[n][1] += 1
    found = triangle_counts(spark.createDataFrame(edges + odd, "src string, dst string")).collect()
    assert {r.id: [r.links, r.triangles] for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.clustering == (pytest.approx(2 * r.triangles / (r.links * (r.links - 1))) if r.links > 1 else None)


def test_summaries_tell_leading_hashtags_of_any_span(spark):
    """Thousands of rare tags a day do not fit a summary, and still every leading one is found."""
    rng = np.random.default_rng(7)
    rows, used = [], {}
    for day in range(60):
        tags = [f"top{t}" for t in rng.zipf(1.3, 1500) if t < 60] + [f"rare{day}-{i}" for i in range(2500)]
        rows.append((day, 1364774400000 + day * 86_400_000 + 5, tags))
        for tag in tags:
            used[day // 30, tag] = used.get((day // 30, tag), 0) + 1
    tweets = spark.createDataFrame(rows, "id long, timestamp_ms long, tags array<string>")
    entities = F.struct(F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"))
    summaries = daily_summaries(tweets.withColumn("entities", entities).repartition(7))
    span = F.floor(F.datediff("day", F.lit("2013-04-01")) / 30).cast("int")
    found = {(r.span, r.hashtag): r.uses for r in leading_hashtags(summaries, span).collect()}
    for part in (0, 1):
        total = sum(n for (p, _), n in used.items() if p == part)
        assert {k for k, n in used.items() if k[0] == part and n >= 0.01 * total} <= {k for k in found if k[0] == part}
        assert all(used[k] >= 0.005 * total and abs(n - used[k]) <= 0.005 * total for k, n in found.items() if k[0] == part)
    assert found


def test_intervals_cover_a_planted_correlation_and_repeat(spark):
    rng = np.random.default_rng(8)
    covered = 0
    for i in range(100):
        x = rng.normal(size=120)
        y = 0.6 * x + 0.8 * rng.normal(size=120)
        low, high = correlation_interval(x, y, i)
        covered += low <= 0.6 <= high
    assert covered >= 88
    day = lambda i: dt.date(2013, 1, 1) + dt.timedelta(days=i)
    rows = [("acme", day(i), float(v), float(w)) for i, (v, w) in enumerate(zip(x, y, strict=True))]
    rows += [("short", day(i), float(i), float(i)) for i in range(29)] + [("flat", day(i), 1.0, float(i)) for i in range(50)]
    rows += [("acme", day(500), None, 1.0)]
    schema = "company string, date date, avgRating double, close double"
    once, again = ({r.company: (r.low, r.high) for r in correlation_intervals(spark.createDataFrame(x, schema), 5).collect()} for x in (rows, rows[::-1]))
    assert once == again and once["short"] == once["flat"] == (None, None)
    assert once["acme"] == pytest.approx((low, high), abs=0.03)


def test_forecasts_equal_least_squares_on_earlier_months(spark):
    rng = np.random.default_rng(11)
    day = lambda i: dt.date(2013, 1, 1) + dt.timedelta(days=i)
    rows = []
    for company in ("acme", "bolt"):
        close = rng.normal(size=200)
        rating = np.append(0.0, 0.5 * close[:-1]) + rng.normal(size=200)
        rows += [(company, day(i), None if i % 17 == 0 else float(r), float(c)) for i, (r, c) in enumerate(zip(rating, close, strict=True))]
    found = {(r.company, r.date): r for r in close_forecasts(spark.createDataFrame(rows, "company string, date date, rating double, close double")).collect()}
    by = {(c, d): (r, x) for c, d, r, x in rows}
    known = [(d + dt.timedelta(1), x, r, by[c, d + dt.timedelta(1)][1]) for (c, d), (r, x) in by.items() if r is not None and (c, d + dt.timedelta(1)) in by]
    assert found.keys() == {k for k, (r, _) in by.items() if r is not None}
    for (company, date), row in found.items():
        r, x = by[company, date]
        past = np.array([(1, c, q, y) for after, c, q, y in known if after < date.replace(day=1)])
        if len(past) < 30:
            assert row.forecast is row.baseline is None
            continue
        a, b, d = np.linalg.lstsq(past[:, :3], past[:, 3])[0]
        e, f = np.linalg.lstsq(past[:, :2], past[:, 3])[0]
        assert (row.forecast, row.baseline) == (pytest.approx(a + b * x + d * r), pytest.approx(e + f * x))
        assert row.actual == by.get((company, date + dt.timedelta(1)), (None, None))[1]
