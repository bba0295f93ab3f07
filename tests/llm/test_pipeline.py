"""The whole corpus pipeline on a few made-up documents, one for each reason to change or drop one."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from ratingtide.llm import pieces

# Syllables of two made-up languages, and of a third that no labelled text has.
SYLLABLES = {"xx": "ba bo bu da do du".split(), "yy": "ish ash ush isk ask usk".split(), "zz": "ключ вода небо".split()}


def spoken(lang: str, seed: int, n: int = 60) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_each_stage_takes_effect(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, spoken(lang, i), lang) for i in range(60) for lang in [("xx", "yy")[i % 2]]]
    item = spoken("xx", 999, 40)
    rows += [
        (100, spoken("zz", 1), None), (101, None, "xx"), (102, "42 !", "xx"), (103, "OK", None), (104, spoken("yy", 104), None),
        (105, spoken("xx", 0), "xx"), (106, spoken("xx", 7) + " " + item + " " + spoken("xx", 8), "xx"),
        (107, spoken("xx", 107) + ' password = "hunter2hunter2" ' + spoken("xx", 108), "xx"),
    ]
    full = [(i, text, lang, "made", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r for r in found.collect()}
    assert set(kept) == {*range(60), 103, 104, 107}
    assert kept[104].lang == "yy" and kept[0].text == spoken("xx", 0)
    assert "hunter2" not in kept[107].text and kept[107].n_chars == len(kept[107].text)
    decoded = pieces.decode(found, pieces.load_vocabulary()).collect()
    assert all(r.decoded == r.text for r in decoded) and len(decoded) == len(kept)
