"""Cases at the edge of what an operator finds, and texts far longer than usual; all texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ratingtide.llm import passages, pieces, quality, secrets


def test_items_cut_short_at_the_end_are_found():
    """A ninth of the words is missing, which leaves a similarity just above the least."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**6)}"
    items = [[word() for _ in range(rng.randrange(40, 120))] for _ in range(1500)]
    texts = [" ".join([word(), word(), *item[: len(item) - (len(item) - 4) // 9], *(word() for _ in range(30))]) for item in items]
    index = passages.PassageIndex(list(range(len(items))), [" ".join(i) for i in items])
    found = index.find(pa.array(texts), 0.8)
    assert (found["row"] == found["item"]).all() and len(found["row"]) >= 0.999 * len(items)


def test_line_marginals_of_a_long_text_equal_a_plain_walk():
    rng = np.random.default_rng(3)
    rows = np.array([0, 1, 1, 701, 703])
    bad, same = rng.normal(size=703) * 3, rng.normal(size=(2, 2))
    found, pairs = quality.marginals(bad, same, rows)
    move, want, expected = np.exp(same), [], np.zeros((2, 2))
    for a, b in itertools.pairwise(rows):
        emit = np.exp(np.outer(bad[a:b], [0, 1]))
        forward, backward = list(emit[:1]), [np.ones(2)] * int(b > a)
        for e in emit[1:]:
            step = (forward[-1] @ move) * e
            forward.append(step / step.sum())
        for e in emit[:0:-1]:
            step = move @ (e * backward[0])
            backward.insert(0, step / step.sum())
        want += [f[1] * g[1] / (f @ g) for f, g in zip(forward, backward)]
        for k in range(b - a - 1):
            p = np.outer(forward[k], emit[k + 1] * backward[k + 1]) * move
            expected += p / p.sum()
    np.testing.assert_allclose(found, want, atol=1e-12)
    np.testing.assert_allclose(pairs, expected, rtol=1e-9)


def test_a_million_lines_are_trained_on_in_under_a_minute():
    rng = np.random.default_rng(3)
    begun = time.monotonic()
    quality.marginals(rng.normal(size=1_000_000), np.zeros((2, 2)), np.array([0, 1_000_000]))
    assert time.monotonic() - begun < 30


def test_texts_cut_into_parts_keep_their_tokens(monkeypatch):
    """Parts are so small here that every text is cut many times, also within words and next to blanks."""
    monkeypatch.setattr(pieces, "PART_BYTES", 24)
    monkeypatch.setattr(pieces, "_SEARCHED", 9)
    rng = random.Random(9)
    texts = ["", None, "   a   b  " * 9, "漢字かな交じり文" * 20, "x" * 300, "Internationalization Хронологија " * 5, "né🙂à" * 30, "", " ", None]
    texts += ["".join(rng.choice("abc éß漢字🙂 .\n") for _ in range(400)) for _ in range(20)] + ["", ""]
    found = pieces.Segmenter(pieces.load_vocabulary()).encode(pa.array(texts)).to_pylist()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    assert found == [None if t is None else model.encode(t) for t in texts]


def test_secrets_at_one_place_go_by_the_order_of_rules(spark):
    rules = [secrets.Rule("long", r"key-[a-z0-9]+"), secrets.Rule("short", r"key-[a-z]+")]
    docs = spark.createDataFrame([(1, "a key-abc123 b")], "doc_id long, text string")
    (row,) = secrets.find_secrets(docs, rules).collect()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == [("long", 2, 12), ("short", 2, 9)]
