"""Merged catalogue rows against a plain merge, in any order of the rows."""

from __future__ import annotations

import random
import tempfile

from ratingtide.plans import catalog
from ratingtide.schemas import PRODUCTS


def plain(rows: list[dict]) -> dict:
    least = lambda name: min((r[name] for r in rows if r[name] is not None), default=None)
    united = lambda lists: None if all(x is None for x in lists) else sorted({repr(e): e for x in lists if x for e in x if e is not None}.values(), key=repr)
    bought, viewed = (united([r["related"] and r["related"][k] for r in rows]) for k in (0, 1))
    ranks = [r["salesRank"] for r in rows if r["salesRank"] is not None]
    best = {k: min(r[k] for r in ranks if r.get(k) is not None) for r in ranks for k, v in r.items() if v is not None}
    return {
        "title": least("title"), "price": least("price"), "imUrl": least("imUrl"), "related": None if bought is viewed is None else (bought, viewed),
        "salesRank": best if ranks else None, "categories": united([r["categories"] for r in rows]),
    }


def test_merged_records_equal_a_plain_merge(spark):
    rng, pick = random.Random(3), lambda *x: rng.choice([None, *x])
    lists = lambda: pick([], ["A", None, "B"], ["C", "A"])
    rows = [
        {"asin": f"P{rng.randrange(12)}", "title": pick("one", "two"), "price": pick(1.0, 2.5), "imUrl": pick("x"), "related": pick((lists(), lists())),
         "salesRank": pick({}, {"Music": 5}, {"Music": 3, "Toys": None}, {"Toys": 1}), "categories": pick([], [["E"], ["E", "F"]], [["E"], None], [["A", None]])}
        for _ in range(60)
    ]
    results = []
    for _ in range(2):
        rng.shuffle(rows)
        base = tempfile.mkdtemp(prefix="merge-")
        spark.createDataFrame([tuple(r[c] for c in PRODUCTS.names) for r in rows], PRODUCTS).repartition(4).write.parquet(f"{base}/products.parquet")
        out = f"{base}/merged"
        found = catalog.catalogue_merge(spark, base, out).collect()
        results.append({r.asin: {c: tuple(r[c]) if c == "related" and r[c] else r[c] for c in PRODUCTS.names if c != "asin"} for r in found})
        again = catalog.catalogue_merge(spark, out).collect()
        assert sorted(found, key=str) == sorted(again, key=str)
    assert results[0] == results[1]
    order = lambda record: {**record, "categories": record["categories"] and sorted(record["categories"], key=repr)}
    by_asin = {a: [r for r in rows if r["asin"] == a] for a in {r["asin"] for r in rows}}
    assert {a: order(r) for a, r in results[0].items()} == {a: order(plain(r)) for a, r in by_asin.items()}
    conflicts = {r.asin for r in spark.read.parquet(f"{out}/conflicts").collect()}
    assert conflicts == {a for a, r in by_asin.items() if any(len({x[c] for x in r} - {None}) > 1 for c in ("title", "price"))}

