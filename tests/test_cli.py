"""The command line runs a job with the options it takes and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratingtide.plans import market
from ratingtide.plans.cli import main


def test_daily_series_written_as_lines_and_csv(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cli-") + "/series"
    main(["rating_vs_stock", "--data", sf_tiny, "--company", "zentora", "--timeframe", "day",
          "--begin", "1356998400", "--end", "1388534400", "--output", out])
    assert sorted(os.listdir(out)) == ["csv", "lines"]
    csv = spark.read.option("header", True).csv(out + "/csv")
    assert csv.columns == ["date", "avgRating", "close"]
    assert csv.count() == market.rating_vs_stock_daily(spark, sf_tiny).count()
    assert spark.read.text(out + "/lines").count() == csv.count()


def test_series_per_company_folders(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cli-") + "/multi"
    main(["multi_company_series", "--data", sf_tiny, "--companies", "zentora,quillix", "--output", out])
    assert {f for f in os.listdir(out) if f.startswith("company=")} <= {"company=zentora", "company=quillix"}


def test_unknown_timeframe_is_an_error(spark, sf_tiny):
    with pytest.raises(ValueError):
        main(["review_count", "--data", sf_tiny, "--company", "zentora", "--timeframe", "fortnight",
              "--output", tempfile.mkdtemp(prefix="cli-")])


def test_reviews_as_json_lines_and_changes_as_headerless_csv(spark, sf_tiny):
    import json

    out = tempfile.mkdtemp(prefix="cli-")
    main(["company_reviews", "--data", sf_tiny, "--company", "zentora", "--output", out + "/reviews"])
    lines = spark.read.text(out + "/reviews").collect()
    assert all(set(json.loads(r.value)) <= {"asin", "overall", "summary", "unixReviewTime", "reviewTime",
                                             "title", "price"} for r in lines)
    main(["rating_stock_pct_change", "--data", sf_tiny, "--company", "zentora", "--output", out + "/changes"])
    rows = spark.read.csv(out + "/changes").collect()
    expected = market.rating_stock_pct_change(spark, sf_tiny).count()
    assert len(rows) == expected
    assert all(r[0] != "date" for r in rows)


def test_several_raw_sources_in_one_command(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="cli-")
    os.mkdir(f"{folder}/books")
    for name, body in {"books/a.txt": "one\ntwo", "books/b.txt": "", "batches.json": "[7, [1, 2]]\n"}.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(body)
    main(["load_raw_files", "--data", sf_tiny, "--raw", f"books=texts:{folder}/books",
          "--raw", f"number_batches=pairs:{folder}/batches.json", "--output", f"{folder}/out"])
    report = spark.read.json(f"{folder}/out/report").collect()
    assert {(r.source, r.records, r.loaded) for r in report} == {("books", 2, 2), ("number_batches", 1, 1)}
    assert spark.read.parquet(f"{folder}/out/books").count() == 2
    with pytest.raises(SystemExit):
        main(["load_raw_files", "--data", sf_tiny, "--raw", "books"])
    with pytest.raises(ValueError):
        main(["load_raw_files", "--data", sf_tiny, "--raw", f"maps=texts:{folder}/books"])
