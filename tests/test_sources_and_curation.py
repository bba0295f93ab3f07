"""Readers and writers round-trip; the curated review table merges batches idempotently."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from urllib.parse import unquote

from pyspark.sql import functions as F

from ratingtide.operators import curate, market
from ratingtide.plans import ingest
from ratingtide.schemas import COMPANIES, PRODUCTS, REVIEWS
from ratingtide.sources import raw, sinks
from ratingtide.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="ratingtide-io-")


def test_json_lines_round_trip_with_declared_schema(spark, sf_tiny):
    products = read_table(spark, sf_tiny, "products")
    out = _tmp() + "/products"
    sinks.write_json_lines(products, out)
    back = raw.read_json_lines(spark, out, PRODUCTS)
    assert_same_rows(rows_of(back), rows_of(products))


def test_missing_json_fields_read_as_null(spark):
    folder = _tmp()
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write(json.dumps({"asin": "B1", "title": "only a title"}) + "\n")
    row = raw.read_json_lines(spark, folder, PRODUCTS).first()
    assert (row.asin, row.title, row.price, row.related) == ("B1", "only a title", None, None)


def test_quote_csv_with_dirty_lines(spark):
    folder = _tmp()
    # Made-up quote file in the vendor layout: an intraday line first, newest first.
    lines = [
        '"date","close","volume","open","high","low"',
        '"13:08","7.52","629,973","7.49","7.55","7.44"',
        '"2013/01/03","7.5245","1889920.0000","7.4854","7.5535","7.4395"',
        '"2013/01/02","","1,200","7.5825","7.6310","7.4607"',
    ]
    with open(os.path.join(folder, "acme-historicalStock.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    companies = spark.createDataFrame([("acme", "Acme", "ACM", "acme-historicalStock.csv", "X")], COMPANIES)
    tables = _tmp()
    companies.write.parquet(f"{tables}/companies.parquet")
    out = ingest.load_quotes(spark, tables, _tmp() + "/quotes", source=folder, fmt="csv")
    got = sorted((r.company, str(r.date), r.close, r.volume) for r in out.collect())
    assert got == [("acme", "2013-01-02", None, 1200), ("acme", "2013-01-03", 7.5245, 1889920)]
    coverage = market.quote_coverage(raw.read_quote_csv(spark, folder), companies).first()
    assert (coverage.quote_lines, coverage.bad_lines, coverage.trading_days) == (3, 1, 2)


def test_key_value_lines(spark):
    folder = _tmp()
    big = 2**62 + 3
    with open(os.path.join(folder, "pages.json"), "w") as fh:
        fh.write(json.dumps(["book-a.txt", "Été\tà la  plage"]) + "\n")
        fh.write(json.dumps(["book-b.txt", ""]) + "\n")
    with open(os.path.join(folder, "ints.json"), "w") as fh:
        fh.write(json.dumps([1, [3, -big, None]]) + "\n")
        fh.write(json.dumps([2, []]) + "\n")
    pages = raw.read_page_pairs(spark, os.path.join(folder, "pages.json")).collect()
    assert [(p.doc_id, p.text) for p in pages] == [("book-a.txt", "Été\tà la  plage"), ("book-b.txt", "")]
    ints = raw.read_number_pairs(spark, os.path.join(folder, "ints.json")).collect()
    assert [(r.batch_id, r["values"]) for r in ints] == [(1, [3, -big, None]), (2, [])]


def test_whole_text_files(spark):
    folder = _tmp()
    for name, body in (("a b+%.txt", "one\ntwo"), ("b.txt", "three"), ("c d+%.txt", "")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    docs = {unquote(os.path.basename(r.doc_id)): r.text for r in raw.read_whole_texts(spark, folder).collect()}
    assert docs == {"a b+%.txt": "one\ntwo", "b.txt": "three", "c d+%.txt": ""}


def test_texts_written_whole_read_back_the_same(spark):
    """All rows of a name become one file with nothing between them, however many rows there are."""
    out = _tmp() + "/books"
    rows = [("a.txt", "Été\r\n"), ("b.txt", None), ("c d.txt", ""), ("c d.txt", "end")] + [("long.txt", f"{i % 10}\n") for i in range(20_001)]
    sinks.write_whole_texts(spark.createDataFrame(rows, "name string, text string").repartition(6), out)
    docs = {unquote(os.path.basename(r.doc_id)): r.text for r in raw.read_whole_texts(spark, out).collect()}
    long = docs.pop("long.txt")
    assert docs == {"a.txt": "Été\r\n", "b.txt": "", "c d.txt": "end"}
    assert len(long) == 2 * 20_001 and sorted(long.split()) == sorted(str(i % 10) for i in range(20_001))
    assert raw.count_text_files(spark, out) == len(os.listdir(out)) == 4
    with pytest.raises(ValueError):
        sinks.write_whole_texts(spark.createDataFrame([(None, "x")], "name string, text string"), out)


def test_delimited_and_per_company_writers(spark):
    df = spark.createDataFrame([("acme", 1.5), ("zeta", 2.0)], "company string, close double")
    out = _tmp()
    sinks.write_delimited(df, out + "/semi", single_file=True)
    files = [f for f in os.listdir(out + "/semi") if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, "semi", files[0])) as fh:
        assert sorted(fh.read().split()) == ["acme;1.5", "zeta;2.0"]
    sinks.write_per_company(df, out + "/by_company")
    folders = sorted(f for f in os.listdir(out + "/by_company") if f.startswith("company="))
    assert folders == ["company=acme", "company=zeta"]
    sinks.write_text_lines(df, out + "/text")
    lines = spark.read.text(out + "/text").collect()
    assert sorted(json.loads(r.value)["company"] for r in lines) == ["acme", "zeta"]


def _review(text, t=1357000000, helpful=(0, 0), name=None):
    return ("R1", "A", name, list(helpful), text, 5.0, "s", t, "x")


def test_curated_table_merges_idempotently_and_keeps_late_rows(spark):
    path = _tmp() + "/curated"
    first = spark.createDataFrame([_review("good"), _review("good"), _review("Good")], REVIEWS)
    curate.merge_batch(spark, first, path)
    curate.merge_batch(spark, first, path)
    assert curate.read_curated(spark, path).count() == 2
    # Repeats, a row differing only in its vote list, a null name and a late row.
    second = spark.createDataFrame(
        [_review("good"), _review("good", helpful=(1, 1)), _review("good", name=None),
         _review("old", t=1300000000)],
        REVIEWS,
    )
    curate.merge_batch(spark, second, path)
    curate.merge_batch(spark, second, path)
    got = sorted((r.reviewText, r.helpful, r.unixReviewTime) for r in curate.read_curated(spark, path).collect())
    assert got == [("Good", [0, 0], 1357000000), ("good", [0, 0], 1357000000), ("good", [1, 1], 1357000000),
                   ("old", [0, 0], 1300000000)]


def test_load_jobs_write_typed_tables(spark, sf_tiny):
    out = _tmp()
    loaded = ingest.load_reviews(spark, sf_tiny, out + "/reviews")
    assert loaded.columns == [*REVIEWS.names, "date"]
    assert loaded.filter(F.col("date").isNull()).count() == 0
    quotes = ingest.load_quotes(spark, sf_tiny, out + "/quotes")
    assert quotes.filter(F.col("date").isNull()).count() == 0
    assert any(name.startswith("company=") for name in os.listdir(out + "/quotes"))


def test_quote_files_written_in_parts_keep_their_name(spark):
    folder = tempfile.mkdtemp(prefix="quote-parts-") + "/quotes"
    names = ["a.csv", "z +%41.csv", "007"]
    rows = [(n, "2013/01/02", "1", "2", "3", "4", "5") for n in names for _ in range(4)]
    lines = spark.createDataFrame(rows, "quote_file string, date string, close string, volume string, open string, high string, low string")
    lines.repartition(3).write.partitionBy("quote_file").csv(folder, header=True)
    assert sorted(tuple(r) for r in raw.read_quote_csv(spark, folder).collect()) == sorted(rows)
