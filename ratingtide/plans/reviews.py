"""Named review jobs: a company's products, its reviews in a window, and their ratings.

Each job takes the session, the folder holding the input tables and its
parameters, and returns a lazy DataFrame. Alongside each job whose result
SQL can state, a SQL constant computes the same result over tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.operators import reviews as ops
from ratingtide.operators import sessions
from ratingtide.operators.deadline import sum_within
from ratingtide.operators.digest import review_digest
from ratingtide.operators.joins import has_at_most
from ratingtide.operators.market import company_matches
from ratingtide.operators.sessions import WEEK
from ratingtide.plans.common import (
    COUNT_FLOOR,
    DEFAULT_BEGIN,
    DEFAULT_COMPANIES,
    DEFAULT_COMPANY,
    DEFAULT_END,
    LISTING_FLOOR,
    RATING_FLOOR,
    table,
)

# SQL fragments shared by the statements below (company zentora, 2013 window).
_IN_WINDOW = "unixReviewTime > 1356998400 AND unixReviewTime < 1388534400"
_R_IN_WINDOW = "r.unixReviewTime > 1356998400 AND r.unixReviewTime < 1388534400"
_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))"


def _pairs_sql(floor: float, needle: str = " zentora ") -> str:
    """Reviews in the window joined to product rows whose title holds ``needle``."""
    return f"""pairs AS (
  SELECT r.reviewerID, r.asin, r.overall, r.summary, r.unixReviewTime, r.reviewTime,
         p.title, p.price, {_UTC_DAY} AS date
  FROM reviews r JOIN products p ON r.asin = p.asin
  WHERE strpos(lower(p.title), '{needle}') > 0 AND p.price > {floor} AND {_R_IN_WINDOW})"""


def _matched(spark: SparkSession, base_dir: str, company: str, floor: float, mode: str = "word") -> DataFrame:
    return ops.matching_products(table(spark, base_dir, "products"), company, floor, mode)


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "reviews")


# --- product and review selection -------------------------------------------------

COMPANY_PRODUCTS_SQL = """
SELECT asin, title, price FROM products
WHERE strpos(lower(title), ' zentora ') > 0 AND price > 50
"""


def company_products(
    spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, floor: float = RATING_FLOOR
) -> DataFrame:
    """Catalogue rows naming the company as a separate word, priced above the floor."""
    return ops.select_products(table(spark, base_dir, "products"), company, floor)


COMPANY_PRODUCTS_SUBSTRING_SQL = """
SELECT asin, title, price FROM products
WHERE strpos(lower(title), 'zentora') > 0 AND price > 100
"""


def company_products_substring(
    spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, floor: float = LISTING_FLOOR
) -> DataFrame:
    """Catalogue rows naming the company anywhere in the title, priced above the floor."""
    return ops.select_products_substring(table(spark, base_dir, "products"), company, floor)


WINDOW_REVIEWS_SQL = f"""
SELECT asin, overall, {_UTC_DAY} AS date FROM reviews WHERE {_IN_WINDOW}
"""


def window_reviews(
    spark: SparkSession, base_dir: str, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Reviews strictly inside the window, the review time replaced by its UTC date."""
    return ops.select_reviews(_reviews(spark, base_dir), begin, end)


REVIEWS_MENTIONING_COMPANY_SQL = f"""
SELECT asin, overall, reviewText, {_UTC_DAY} AS date FROM reviews
WHERE {_IN_WINDOW} AND strpos(lower(reviewText), ' zentora ') > 0
"""


def reviews_mentioning_company(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Reviews in the window whose text names the company as a separate word."""
    return ops.reviews_mentioning(_reviews(spark, base_dir), company, begin, end)


COMPANY_REVIEWS_SQL = f"""
WITH {_pairs_sql(100, "zentora")}
SELECT asin, overall, summary, unixReviewTime, reviewTime, title, price FROM pairs
"""


def company_reviews(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
    floor: float = LISTING_FLOOR,
) -> DataFrame:
    """The company's reviews in the window with their product's title and price."""
    products = _matched(spark, base_dir, company, floor, "substring")
    reviews = ops.in_window(_reviews(spark, base_dir), begin, end)
    return ops.company_reviews(reviews, products)


REVIEW_EXAMPLES_SQL = COMPANY_REVIEWS_SQL + """
ORDER BY asin NULLS FIRST, overall NULLS FIRST, summary NULLS FIRST, unixReviewTime NULLS FIRST,
         reviewTime NULLS FIRST, title NULLS FIRST, price NULLS FIRST
LIMIT 10
"""


def review_examples(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    n: int = 10,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """A fixed, repeatable handful of the company's joined reviews."""
    return ops.first_rows(company_reviews(spark, base_dir, company, begin, end), n)


def review_sample(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    fraction: float = 0.2,
    seed: int = 17,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """A random sample of the company's joined reviews, each pair kept with probability ``fraction``."""
    if not 0.0 <= float(fraction) <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    reviews = ops.in_window(_reviews(spark, base_dir), begin, end)
    products = ops.matching_products(table(spark, base_dir, "products"), company, LISTING_FLOOR, "substring")
    return ops.sample_pairs(reviews, products, fraction, seed)


# --- counts ----------------------------------------------------------------------

COUNT_RATINGS_SQL = f"WITH {_pairs_sql(25)} SELECT count(*) AS count FROM pairs"


def count_ratings(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Exact number of the company's reviews in the window (once per matching product row)."""
    return ops.count_pairs(_reviews(spark, base_dir), _matched(spark, base_dir, company, COUNT_FLOOR), begin, end)


def review_count(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Number of the company's reviews per period; an unknown timeframe raises."""
    matched = _matched(spark, base_dir, company, COUNT_FLOOR)
    return ops.count_reviews(_reviews(spark, base_dir), matched, timeframe, begin=begin, end=end)


REVIEW_COUNT_BY_DAY_SQL = f"WITH {_pairs_sql(25)} SELECT date, count(*) AS count FROM pairs GROUP BY date"
REVIEW_COUNT_BY_WEEK_SQL = (
    f"WITH {_pairs_sql(25)} SELECT CAST(weekofyear(date) AS INTEGER) AS date, count(*) AS count "
    "FROM pairs GROUP BY 1"
)
REVIEW_COUNT_BY_MONTH_SQL = (
    f"WITH {_pairs_sql(25)} SELECT CAST(month(date) AS INTEGER) AS date, count(*) AS count "
    "FROM pairs GROUP BY 1"
)

def review_count_by_day(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Number of the company's reviews per UTC day in the window."""
    return review_count(spark, base_dir, company, "day", **window)


def review_count_by_week(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Number of the company's reviews per ISO week number, years merged."""
    return review_count(spark, base_dir, company, "week", **window)


def review_count_by_month(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Number of the company's reviews per month number, years merged."""
    return review_count(spark, base_dir, company, "month", **window)


# --- mean ratings ------------------------------------------------------------------

def avg_rating_by(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Mean rating of the company's reviews per period; an unknown timeframe raises."""
    matched = _matched(spark, base_dir, company, RATING_FLOOR)
    return ops.avg_rating(_reviews(spark, base_dir), matched, timeframe, begin=begin, end=end)


AVG_RATING_BY_DAY_SQL = f"WITH {_pairs_sql(50)} SELECT date, avg(overall) AS avgRating FROM pairs GROUP BY date"
AVG_RATING_BY_WEEK_SQL = (
    f"WITH {_pairs_sql(50)} SELECT CAST(weekofyear(date) AS INTEGER) AS date, avg(overall) AS avgRating "
    "FROM pairs GROUP BY 1"
)
AVG_RATING_BY_MONTH_SQL = (
    f"WITH {_pairs_sql(50)} SELECT CAST(month(date) AS INTEGER) AS date, avg(overall) AS avgRating "
    "FROM pairs GROUP BY 1"
)
AVG_RATING_BY_YEAR_MONTH_SQL = (
    f"WITH {_pairs_sql(50)} SELECT strftime(date, '%Y-%m') AS date, avg(overall) AS avgRating "
    "FROM pairs GROUP BY 1"
)
AVG_RATING_BY_10DAYS_SQL = (
    f"WITH {_pairs_sql(50)} SELECT substr(strftime(date, '%Y-%m-%d'), 1, 9) AS date, "
    "avg(overall) AS avgRating FROM pairs GROUP BY 1"
)

def avg_rating_by_day(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating of the company's reviews per UTC day in the window."""
    return avg_rating_by(spark, base_dir, company, "day", **window)


def avg_rating_by_week(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating per ISO week number, years merged."""
    return avg_rating_by(spark, base_dir, company, "week", **window)


def avg_rating_by_month(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating per month number, years merged."""
    return avg_rating_by(spark, base_dir, company, "month", **window)


def avg_rating_by_year_month(
    spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window
) -> DataFrame:
    """Mean rating per calendar month (yyyy-MM)."""
    return avg_rating_by(spark, base_dir, company, "year_month", **window)


def avg_rating_by_10days(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating per ten-day bucket (days 1-9, 10-19, 20-29, 30-31)."""
    return avg_rating_by(spark, base_dir, company, "10days", **window)


AVG_RATING_OVERALL_SQL = f"WITH {_pairs_sql(50)} SELECT avg(overall) AS avgRating FROM pairs"


def avg_rating_overall(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """One mean rating over all of the company's reviews in the window."""
    matched = _matched(spark, base_dir, company, RATING_FLOOR)
    return ops.overall_rating(_reviews(spark, base_dir), matched, begin, end)


AVG_RATING_BY_REVIEW_TIME_SQL = f"""
WITH {_pairs_sql(50)}
SELECT reviewTime, avg(overall) AS avgRating, avg(unixReviewTime) AS avgtime FROM pairs GROUP BY reviewTime
"""


def avg_rating_by_review_time(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Mean rating and mean review time per review-day label."""
    matched = _matched(spark, base_dir, company, RATING_FLOOR)
    return ops.rating_by_review_time(_reviews(spark, base_dir), matched, begin, end)


# --- approximate answers -------------------------------------------------------------

def count_ratings_within_time_limit(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    timeout_ms: int = 10_000,
    confidence: float = 0.95,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """The company's review count as far as it gets within a time limit.

    The limit holds for counting, once the company's products are matched.
    When it passes before every task finishes, the count is extrapolated from
    the finished ones and the rest is cancelled. Returns one row: ``count``
    (the estimate rounded), ``low``, ``high`` and ``confidence``; when every
    task finishes in time the interval closes on the exact count.
    """
    matched = _matched(spark, base_dir, company, COUNT_FLOOR).select("asin")
    reviews = ops.in_window(_reviews(spark, base_dir), begin, end).select("asin")
    if ops.few(matched):
        matched = F.broadcast(matched)
    pairs = reviews.join(matched, "asin").select(F.lit(1).cast("tinyint").alias("one"))

    def count_batches(batches):
        # Defined here so that it travels to the workers by value: they need
        # pyarrow, not this package.
        import pyarrow as pa

        yield pa.RecordBatch.from_pydict({"n": [sum(b.num_rows for b in batches)]})

    # Each task counts its rows from Arrow batches and yields one number.
    per_task = pairs.mapInArrow(count_batches, "n bigint").rdd.map(lambda row: float(row.n))
    return spark.createDataFrame([sum_within(per_task, timeout_ms, confidence)], "count bigint, low double, high double, confidence double")


REVIEWER_ACTIVITY_SKEW_SQL = """
WITH c AS (
  SELECT reviewerID, count(*) AS reviews FROM reviews
  WHERE unixReviewTime > 1356998400 AND unixReviewTime < 1388534400 GROUP BY reviewerID)
SELECT reviewerID, reviews, reviews / sum(reviews) OVER () AS share, reviews >= 10 * avg(reviews) OVER () AS heavy FROM c
"""


def reviewer_activity_skew(
    spark: SparkSession, base_dir: str, times: float = 10.0, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Reviews in the window and share of all by reviewer; ``heavy`` marks ``times`` the mean number or more."""
    counts = ops.in_window(_reviews(spark, base_dir), begin, end).groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviews"))
    totals = F.broadcast(counts.agg(F.sum("reviews").alias("total"), F.count(F.lit(1)).alias("reviewers")))
    return counts.join(totals).select(
        "reviewerID",
        "reviews",
        (F.col("reviews") / F.col("total")).alias("share"),
        (F.col("reviews") * F.col("reviewers") >= F.lit(float(times)) * F.col("total")).alias("heavy"),
    )


def distinct_reviewers_approx(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate number of distinct reviewers of each company's products in the window.

    Reviewers are folded into mergeable HyperLogLog sketches inside each
    task. With few matching products (a size check) reviews are joined to
    them where they are read and sketched per company; otherwise each asin
    gets a sketch first and a company's sketches are unioned. A product with
    a huge share of reviews is one sketch per task, never one huge group.
    """
    names = list(dict.fromkeys(companies))
    matches = company_matches(spark, table(spark, base_dir, "products"), names, RATING_FLOOR).select("asin", "company")
    reviews = (
        ops.in_window(_reviews(spark, base_dir), begin, end)
        .filter(F.col("reviewerID").isNotNull())
        .select("asin", "reviewerID")
    )
    if has_at_most(matches):
        # Few matching products: join where reviews are read, sketch per company.
        per_company = reviews.join(F.broadcast(matches), "asin").groupBy("company").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("reviewerID", lg_config_k)).alias("reviewers")
        )
    else:
        per_asin = reviews.groupBy("asin").agg(F.hll_sketch_agg("reviewerID", lg_config_k).alias("sketch"))
        per_company = (
            per_asin.join(matches, "asin")
            .groupBy("company")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"))
        )
    wanted = spark.createDataFrame([(n,) for n in names], "company string")
    return F.broadcast(wanted).join(per_company, "company", "left").select(
        "company", F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers")
    )



REVIEWER_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews),
gaps AS (SELECT *, unixReviewTime - lag(unixReviewTime) OVER (PARTITION BY reviewerID ORDER BY unixReviewTime) > 604800 AS opens FROM r),
s AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY reviewerID ORDER BY unixReviewTime) AS session FROM gaps)
SELECT reviewerID, min({_UTC_DAY}) AS first_date, max({_UTC_DAY}) AS last_date, count(*) AS reviews,
       count(DISTINCT asin) AS products, avg(overall) AS avg_rating
FROM s GROUP BY reviewerID, session
"""


def reviewer_sessions(spark: SparkSession, base_dir: str, pause: int = WEEK) -> DataFrame:
    """Bursts of reviewing: runs of one reviewer's reviews, each at most ``pause`` seconds after the one before."""
    return sessions.reviewer_sessions(table(spark, base_dir, "reviews"), pause)


PRODUCT_REVIEW_DIGEST_SQL = """
WITH r AS (
  SELECT *, coalesce(helpful[1], 0) AS votes, coalesce(helpful[2], 0) AS all_votes,
         reviewText IS NOT NULL AND trim(regexp_replace(reviewText, '[\\s\\x0b\\x{85}\\x{a0}\\x{2000}-\\x{200a}\\x{202f}\\x{3000}]', '', 'g')) <> '' AS told
  FROM (SELECT DISTINCT * FROM reviews)),
best AS (
  SELECT asin, overall >= 4 AS good, reviewText, votes FROM r WHERE told AND overall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asin, overall >= 4 ORDER BY votes DESC, all_votes, unixReviewTime DESC, reviewText) = 1)
SELECT n.asin, n.reviews, n.avg_rating, p.reviewText AS praise, p.votes AS praise_votes, c.reviewText AS criticism, c.votes AS criticism_votes
FROM (SELECT asin, count(*) AS reviews, avg(overall) AS avg_rating FROM r GROUP BY asin) n
LEFT JOIN best p ON n.asin = p.asin AND p.good LEFT JOIN best c ON n.asin = c.asin AND NOT c.good
"""


def product_review_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's reviews summed up for its page: count, mean rating, most helpful praise and criticism."""
    return review_digest(table(spark, base_dir, "reviews"))
