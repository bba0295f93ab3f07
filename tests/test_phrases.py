"""Phrase search against a plain search of every page, and from a kept index."""

from __future__ import annotations

import tempfile

from ratingtide.operators import phrases
from ratingtide.plans import text
from ratingtide.plans.cli import main
from tests.test_plans_and_invariants import plan_of

PAGES = [
    ("a", "The cat\nsat. The CAT sat -- the cat's sat"),
    ("a", "cat"), ("a", "sat the cat"), ("a", "sat the cat"),
    ("b", "na na na na"), ("b", "42 the * cat!"), ("b", None), ("b", ""), ("c", "Été à la plage"),
]


def plain_words(text: str | None) -> list[str]:
    return [w for token in (text or "").split() if (w := "".join(c for c in token if c.isalpha()).lower())]


def test_phrases_equal_a_plain_search(spark):
    asked = ["the cat", "The  Cat!", "na na", "cat", "sat the cat sat", "été à", "?!", "the cat", "nowhere at all", "cat sat the"]
    folder = tempfile.mkdtemp(prefix="phrases-") + "/index"
    phrases.write_word_positions(spark.createDataFrame(PAGES, "doc_id string, text string"), folder)
    want = {}
    for phrase in set(asked):
        parts = plain_words(phrase)
        for title, body in PAGES:
            words = plain_words(body)
            n = sum(words[i : i + len(parts)] == parts for i in range(len(words))) if parts else 0
            if n:
                pages, total = want.get((phrase, title), (0, 0))
                want[phrase, title] = (pages + 1, total + n)
    found = phrases.find_phrases(spark, folder, asked).collect()
    assert {(r.phrase, r.doc_id): (r.pages, r.occurrences) for r in found} == want
    assert phrases.find_phrases(spark, folder, []).count() == phrases.find_phrases(spark, folder, ["..."]).count() == 0


def test_later_searches_read_only_the_index(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="phrases-")
    main(["index_book_words", "--data", sf_tiny, "--output", f"{folder}/index"])
    main(["book_phrase_search", "--data", "/no/such/folder", "--index", f"{folder}/index", "--phrase", "of the", "--output", f"{folder}/hits"])
    hits = spark.read.json(f"{folder}/hits").count()
    assert hits == text.book_phrase_search(spark, sf_tiny, ["of the"]).count() > 0
    plan = plan_of(text.book_phrase_search(spark, sf_tiny, ["of the"], f"{folder}/index"))
    assert "In(word, [of,the])" in plan and "book_pages" not in plan
