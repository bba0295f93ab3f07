"""Command line: run one named job over a folder of input tables and write its result.

    python -m ratingtide rating_vs_stock --data /path/to/tables --company zentora \\
        --timeframe day --begin 1356998400 --end 1388534400 --output /path/to/out

Only the options a job takes are passed to it. The result is written in the
form its readers expect (see ``WRITERS``); other jobs write JSON lines. Load
jobs write their table to ``--output`` themselves, and read raw files with
``--source`` and ``--format``; ``load_raw_files`` takes several with ``--raw``. Streaming jobs resume from their ``--run-dir``.
Run it with ``spark-submit`` on a cluster; the session's own settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingtide.plans.registry import JOBS
from ratingtide.session import configure
from ratingtide.sources import sinks


def _daily_series(df: DataFrame, out: str) -> None:
    """The rating-versus-close series as text lines and as CSV with a header."""
    df = df.persist()
    sinks.write_text_lines(df, f"{out}/lines")
    sinks.write_csv(df, f"{out}/csv", header=True)
    df.unpersist()


WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "company_reviews": sinks.write_json_lines,
    "rating_vs_stock": _daily_series,
    "rating_stock_pct_change": lambda df, out: sinks.write_csv(df, out, header=False),
    "multi_company_series": sinks.write_per_company,
}


def _raw_source(given: str) -> tuple[str, tuple[str, str]]:
    """``NAME=FORMAT:LOCATION`` as a source's name, location and format."""
    name, named, rest = given.partition("=")
    fmt, placed, location = rest.partition(":")
    if not (named and placed and location):
        raise argparse.ArgumentTypeError(f"{given!r} is not NAME=FORMAT:LOCATION")
    return name, (location, fmt)


def _parse(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ratingtide", description="Run a named ratingtide job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--output", help="folder to write the result to")
    p.add_argument("--source", help="raw input of a load job, if not its table in --data")
    p.add_argument("--format", dest="fmt", help="format of --source: parquet, json, csv, pairs or texts")
    p.add_argument(
        "--raw", dest="sources", action="append", type=_raw_source, metavar="NAME=FORMAT:LOCATION",
        help="raw input of load_raw_files, once for each source, such as books=texts:/data/books",
    )
    p.add_argument("--phrase", dest="phrases", action="append", help="phrase to search for; may be given several times")
    p.add_argument("--index", help="folder of an index that a search answers from")
    p.add_argument("--summaries", help="folder of daily hashtag summaries to answer from")
    p.add_argument("--run-dir", help="folder in which a streaming job keeps its progress and result")
    p.add_argument("--company")
    p.add_argument("--companies", help="comma-separated company names")
    p.add_argument("--timeframe", help="day, week, month, year_month or 10days")
    p.add_argument("--begin", type=int, help="window start, epoch seconds (exclusive for reviews)")
    p.add_argument("--end", type=int, help="window end, epoch seconds (exclusive for reviews)")
    p.add_argument("--k", type=int)
    p.add_argument("--n", type=int)
    p.add_argument("--fraction", type=float)
    p.add_argument("--seed", type=int)
    p.add_argument("--threshold", type=int)
    p.add_argument("--pause", type=int, help="longest pause within a session, in seconds")
    p.add_argument("--min-share", type=float, help="least share of all co-purchase lists that a bundle is in")
    p.add_argument("--category")
    p.add_argument("--width", type=int)
    p.add_argument("--show", action="store_true", help="also print up to 20 result rows")
    return p.parse_args(argv)


def job_arguments(job: Callable[..., DataFrame], args: argparse.Namespace) -> dict:
    """The options given on the command line that ``job`` accepts."""
    accepted = inspect.signature(job).parameters
    given = {k: v for k, v in vars(args).items() if v is not None}
    if "companies" in given:
        given["companies"] = [c.strip() for c in given["companies"].split(",") if c.strip()]
    if "sources" in given:
        given["sources"] = dict(given["sources"])
    names = set(accepted)
    if any(p.kind is inspect.Parameter.VAR_KEYWORD for p in accepted.values()):
        names |= {"begin", "end"}
    return {k: v for k, v in given.items() if k in names and k not in ("spark", "base_dir")}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = configure(SparkSession.builder.appName(f"ratingtide-{args.job}").getOrCreate())
    job = JOBS[args.job]
    given = job_arguments(job, args)
    result = job(spark, args.data, **given)
    if args.output and "output" not in given:
        WRITERS.get(args.job, sinks.write_json_lines)(result, args.output)
    if args.show or not args.output:
        result.show(20, truncate=False)
    return 0
