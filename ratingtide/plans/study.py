"""All company jobs for every listed company at once, with a manifest of what was delivered.

No job runs company by company: each of the seven results is one table with a
``company`` column, from one pass over the reviews, and is split when written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date
from ratingtide.operators import market, reviews
from ratingtide.plans.common import COUNT_FLOOR, DEFAULT_BEGIN, DEFAULT_END, LISTING_FLOOR, RATING_FLOOR, table
from ratingtide.plans.panel import _QUOTE_DAYS
from ratingtide.plans.reviews import _R_IN_WINDOW, _UTC_DAY
from ratingtide.session import new_run_dir
from ratingtide.sources.sinks import write_table

JOBS = (
    "company_reviews", "review_count_by_day", "count_ratings", "avg_rating_by_day", "avg_rating_overall", "stock_history", "rating_vs_stock_daily",
)


def company_results(spark: SparkSession, base_dir: str, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> dict[str, DataFrame]:
    """The result of each of ``JOBS`` for all companies, with a column ``company`` besides its own."""
    read = lambda name: table(spark, base_dir, name)
    products, companies, within = read("products"), read("companies"), reviews.in_window(read("reviews"), begin, end)
    day = epoch_to_date("unixReviewTime").alias("date")
    totals = lambda floor: reviews.pair_totals(within, market.all_company_matches(products, companies, floor), [day], ["company"])
    counted, rated = totals(COUNT_FLOOR), totals(RATING_FLOOR)
    daily = rated.select("company", "date", reviews.mean_rating(rated).alias("avgRating"))
    every = companies.select("company").join(rated.groupBy("company").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated")), "company", "left")
    pairs = companies.select("company").join(counted.groupBy("company").agg(F.sum("pairs").alias("pairs")), "company", "left")
    quotes = market.select_stock(market.load_quotes(read("quotes"), companies), begin, end)
    named = market.titles_naming(products.filter(F.col("price") > LISTING_FLOOR), companies)
    listed = within.select(*reviews.REVIEW_COLUMNS).join(named, "asin")
    return dict(zip(JOBS, (
        listed.select("company", *reviews.REVIEW_COLUMNS, "title", "price"),
        counted.select("company", "date", F.col("pairs").alias("count")),
        pairs.select("company", F.coalesce("pairs", F.lit(0).cast("long")).alias("count")),
        daily,
        every.select("company", reviews.mean_rating(every).alias("avgRating")),
        quotes.select("company", "date", "volume", "high", "low", "open", "close"),
        market.rating_vs_close(daily, quotes, "day", ["company"]),
    ), strict=True))


COMPANY_STUDY_SQL = f"""
WITH {_QUOTE_DAYS},
m AS (
  SELECT c.company, p.asin, p.price, strpos(lower(p.title), ' ' || lower(c.company) || ' ') > 0 AS apart
  FROM products p JOIN companies c ON strpos(lower(p.title), lower(c.company)) > 0),
pairs AS (SELECT m.*, {_UTC_DAY} AS date FROM reviews r JOIN m ON r.asin = m.asin WHERE {_R_IN_WINDOW}),
stock AS (SELECT company, date FROM q WHERE date BETWEEN DATE '2013-01-01' AND DATE '2014-01-01'),
rated AS (SELECT DISTINCT company, date FROM pairs WHERE apart AND price > 50),
results AS (
  SELECT company, 'company_reviews' AS job, date FROM pairs WHERE price > 100
  UNION ALL SELECT DISTINCT company, 'review_count_by_day', date FROM pairs WHERE apart AND price > 25
  UNION ALL SELECT company, 'count_ratings', NULL FROM companies
  UNION ALL SELECT company, 'avg_rating_by_day', date FROM rated
  UNION ALL SELECT company, 'avg_rating_overall', NULL FROM companies
  UNION ALL SELECT company, 'stock_history', date FROM stock
  UNION ALL SELECT company, 'rating_vs_stock_daily', date FROM stock JOIN rated USING (company, date))
SELECT c.company, j.job, count(r.job) AS rows, min(r.date) AS first_date, max(r.date) AS last_date
FROM companies c CROSS JOIN (SELECT unnest({list(JOBS)}) AS job) j LEFT JOIN results r ON r.company = c.company AND r.job = j.job
GROUP BY c.company, j.job
"""


def company_study(spark: SparkSession, base_dir: str, output: str | None = None, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> DataFrame:
    """Deliver the results of seven company jobs for every listed company: ``company, job, rows, first_date, last_date``.

    Each result lies in ``<output>/<job>/company=<name>``, and the returned
    manifest, counted from what was written, in ``<output>/manifest``.
    """
    out = output or new_run_dir(spark, "company_study")
    companies, found = table(spark, base_dir, "companies").select("company"), []
    for job, result in company_results(spark, base_dir, begin, end).items():
        write_table(result, f"{out}/{job}", partition_by=["company"])
        written = spark.read.schema(result.schema).parquet(f"{out}/{job}")
        day = F.col("date") if "date" in result.columns else epoch_to_date("unixReviewTime") if "unixReviewTime" in result.columns else F.lit(None).cast("date")
        rows = written.groupBy("company").agg(F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
        found.append(companies.join(rows, "company", "left").select("company", F.lit(job).alias("job"), F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "first_date", "last_date"))
    manifest = reduce(DataFrame.unionByName, found)
    write_table(manifest, f"{out}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{out}/manifest")
