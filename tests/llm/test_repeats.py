"""Removal of repeated passages against a count of all windows, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingtide.llm import repeats

SCHEMA = "doc_id long, text string, begins string"


def prose(seed: int, n: int, of: int = 200) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def plain(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("small_sketch", [False, True])
def test_what_stays_equals_a_count_of_all_windows(spark, monkeypatch, small_sketch):
    """Also where the sketch is so small that most windows pass it, and windows are sorted out in small lots."""
    if small_sketch:
        monkeypatch.setattr(repeats, "CELL_BITS", 16)
        monkeypatch.setattr(repeats, "_HELD", 500)
    passage, edge = prose(1, 60), prose(2, 35)
    texts = [
        prose(10, 50) + " " + passage + "\n" + prose(11, 40),
        passage.replace(" ", "\t\n"),
        prose(12, 5) + " " + edge, edge + " " + prose(13, 100), " ".join(edge.split()[:34]) + " " + prose(14, 9),
        prose(15, 200), prose(15, 200), prose(15, 200) + " more",
        "round " * 36, "once " * 35, "twice and " * 40,
        prose(16, 45) + " " + prose(16, 45),
        None, "", " \n ", "word", "    café 你好 " * 20, edge.upper(),
        *[passage + " " + prose(100 + i, 30) for i in range(40)],
        prose(17, 30_000, of=10**6) + " " + passage,
    ]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    have = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert have == dict(enumerate(plain(texts, 35)))


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text, other = prose(20, 50), prose(21, 50)
    rows = [(None, text, ""), (None, text, ""), (1, other, ""), (1, other, ""), (1, "short", ""), (1, "short", "")]
    have = sorted((r.text, r.n_removed) for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert have == [("", 50)] * 4 + [("short", 0)] * 2
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_anchors_are_counted_at_least_as_often_as_their_windows():
    rng = np.random.default_rng(5)
    words = rng.integers(1, 4, 3000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    words[1000:1200] = words[1000]
    whole = np.arange(len(words)) + 12 <= len(words)
    anchors, places = repeats.window_anchors(words, whole, 12, 6)
    counted = Counter(places.tolist())
    windows = Counter(tuple(words[i : i + 12].tolist()) for i in range(len(words) - 11))
    assert all(counted[a] >= windows[tuple(words[i : i + 12].tolist())] for i, a in enumerate(anchors.tolist()))


def test_joins_over_runs_equal_plain_ones():
    x = np.arange(50, dtype=np.uint64)[::-1] % 7
    for n in (1, 2, 7, 18, 35, 50):
        assert repeats.over_runs(x, n, lambda a, b, _: np.minimum(a, b)).tolist() == [min(x[i : i + n]) for i in range(51 - n)]
    assert len(repeats.over_runs(x, 51, lambda a, b, _: a)) == 0
