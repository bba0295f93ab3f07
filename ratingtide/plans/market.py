"""Named share-price jobs and the rating-versus-price comparisons.

Single-company jobs read the company's quote file name from the companies
table (an unknown company raises) and push that file name into the quote
scan. Multi-company jobs read products, reviews and quotes once for all
companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.operators import market as ops
from ratingtide.operators.bootstrap import correlation_intervals
from ratingtide.operators.reviews import few, in_window, listings_per_asin, matching_products
from ratingtide.plans.common import (
    DEFAULT_BEGIN,
    DEFAULT_COMPANIES,
    DEFAULT_COMPANY,
    DEFAULT_END,
    RATING_FLOOR,
    table,
)
from ratingtide.plans.reviews import _R_IN_WINDOW, _UTC_DAY, _pairs_sql
from ratingtide.session import stored

# SQL fragments: typed quote lines of one company or of the six default companies.
_QUOTE_FIELDS = """CAST(try_strptime(q.date, '%Y/%m/%d') AS DATE) AS date,
         TRY_CAST(q.close AS DOUBLE) AS close,
         CAST(trunc(TRY_CAST(replace(q.volume, ',', '') AS DECIMAL(38,18))) AS BIGINT) AS volume,
         TRY_CAST(q.open AS DOUBLE) AS open, TRY_CAST(q.high AS DOUBLE) AS high,
         TRY_CAST(q.low AS DOUBLE) AS low"""
_NAMES = "names(company) AS (VALUES ('zentora'), ('quillix'), ('marovo'), ('nyxel'), ('talvan'), ('brisko'))"
_QUOTES_ONE = f"""qw AS (
  SELECT * FROM (
    SELECT c.company, {_QUOTE_FIELDS}
    FROM quotes q JOIN companies c ON q.quote_file = c.quote_file WHERE c.company = 'zentora')
  WHERE date IS NOT NULL AND date BETWEEN DATE '2013-01-01' AND DATE '2014-01-01')"""
_QUOTES_MANY = f"""qw AS (
  SELECT * FROM (
    SELECT c.company, {_QUOTE_FIELDS}
    FROM quotes q JOIN companies c ON q.quote_file = c.quote_file
    WHERE c.company IN (SELECT company FROM names))
  WHERE date IS NOT NULL AND date BETWEEN DATE '2013-01-01' AND DATE '2014-01-01')"""
_PAIRS_MANY = f"""m AS (
  SELECT p.asin, n.company FROM products p JOIN names n
    ON strpos(lower(p.title), ' ' || lower(n.company) || ' ') > 0
  WHERE p.price > 50),
pairs AS (
  SELECT m.company, r.asin, r.reviewerID, r.overall, {_UTC_DAY} AS date
  FROM reviews r JOIN m ON r.asin = m.asin
  WHERE {_R_IN_WINDOW})"""


def _quotes(spark: SparkSession, base_dir: str, names: Sequence[str]) -> DataFrame:
    raw = table(spark, base_dir, "quotes")
    return ops.company_quotes(spark, raw, table(spark, base_dir, "companies"), names)


def _window_quotes(spark: SparkSession, base_dir: str, names: Sequence[str], begin: int, end: int) -> DataFrame:
    return ops.select_stock(_quotes(spark, base_dir, names), begin, end)


# --- one company's quotes ----------------------------------------------------------

STOCK_HISTORY_SQL = f"WITH {_QUOTES_ONE} SELECT date, volume, high, low, open, close FROM qw ORDER BY date"


def stock_history(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """One company's daily quotes in the inclusive date window, in date order."""
    return ops.stock_history(_quotes(spark, base_dir, [company]), begin, end)


AVG_CLOSE_BY_WEEK_SQL = (
    f"WITH {_QUOTES_ONE} SELECT CAST(weekofyear(date) AS INTEGER) AS date, avg(close) AS close FROM qw GROUP BY 1"
)
AVG_CLOSE_BY_MONTH_SQL = (
    f"WITH {_QUOTES_ONE} SELECT CAST(month(date) AS INTEGER) AS date, avg(close) AS close FROM qw GROUP BY 1"
)


def avg_close(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    timeframe: str = "week",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Mean close per period of one company's quotes in the window."""
    return ops.avg_close(_window_quotes(spark, base_dir, [company], begin, end), timeframe)


def avg_close_by_week(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean close per ISO week number, years merged."""
    return avg_close(spark, base_dir, company, "week", **window)


def avg_close_by_month(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean close per month number, years merged."""
    return avg_close(spark, base_dir, company, "month", **window)


# --- rating beside close -------------------------------------------------------------

RATING_VS_STOCK_DAILY_SQL = f"""
WITH {_pairs_sql(50)}, {_QUOTES_ONE},
ratings AS (SELECT date, avg(overall) AS avgRating FROM pairs GROUP BY date)
SELECT r.date, r.avgRating, q.close FROM ratings r JOIN qw q ON r.date = q.date
"""


def _period_sql(expr: str) -> str:
    return f"""
WITH {_pairs_sql(50)}, {_QUOTES_ONE},
ratings AS (SELECT CAST({expr} AS INTEGER) AS d, avg(overall) AS avgRating FROM pairs GROUP BY 1),
closes AS (SELECT CAST({expr} AS INTEGER) AS d, avg(close) AS close FROM qw GROUP BY 1)
SELECT r.d AS date, r.avgRating, c.close FROM ratings r JOIN closes c ON r.d = c.d
"""


RATING_VS_STOCK_WEEKLY_SQL = _period_sql("weekofyear(date)")
RATING_VS_STOCK_MONTHLY_SQL = _period_sql("month(date)")


def rating_vs_stock(
    spark: SparkSession,
    base_dir: str,
    company: str = DEFAULT_COMPANY,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """The company's mean rating beside its close, per period both sides have.

    Daily: one row per quote line of a rated day. Other timeframes: mean
    rating beside mean close per period.
    """
    quotes = _window_quotes(spark, base_dir, [company], begin, end)
    matched = matching_products(table(spark, base_dir, "products"), company, RATING_FLOOR)
    ratings = ops.company_ratings(
        table(spark, base_dir, "reviews"),
        listings_per_asin(matched).withColumn("company", F.lit(company)),
        timeframe,
        begin,
        end,
        broadcast=few(matched),
    )
    return ops.rating_vs_close(ratings, quotes, timeframe, ["company"]).drop("company")


def rating_vs_stock_daily(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating beside each close of the same UTC day; days without quotes are absent."""
    return rating_vs_stock(spark, base_dir, company, "day", **window)


def rating_vs_stock_weekly(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating beside mean close per ISO week number."""
    return rating_vs_stock(spark, base_dir, company, "week", **window)


def rating_vs_stock_monthly(spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window) -> DataFrame:
    """Mean rating beside mean close per month number."""
    return rating_vs_stock(spark, base_dir, company, "month", **window)


RATING_STOCK_PCT_CHANGE_SQL = f"""
WITH {_pairs_sql(50)}, {_QUOTES_ONE},
ratings AS (SELECT date, avg(overall) AS avgRating FROM pairs GROUP BY date),
daily AS (SELECT r.date, r.avgRating, q.close FROM ratings r JOIN qw q ON r.date = q.date),
series AS (SELECT date, max(avgRating) AS avgRating, min(close) AS close FROM daily GROUP BY date),
nexts AS (
  SELECT date, avgRating, close,
         lead(date) OVER (ORDER BY date) AS nd,
         lead(avgRating) OVER (ORDER BY date) AS nr,
         lead(close) OVER (ORDER BY date) AS nc
  FROM series)
SELECT date, avgRating, close,
       CASE WHEN avgRating = 0 THEN NULL ELSE (nr - avgRating) * 100 / avgRating END AS rating_change,
       CASE WHEN close = 0 THEN NULL ELSE (nc - close) * 100 / close END AS close_change
FROM nexts WHERE nd IS NOT NULL
"""


def rating_stock_pct_change(
    spark: SparkSession, base_dir: str, company: str = DEFAULT_COMPANY, **window
) -> DataFrame:
    """Day-to-day percent change of the daily mean rating and of the close."""
    daily = rating_vs_stock_daily(spark, base_dir, company, **window)
    return ops.pct_change_series(daily.withColumn("company", F.lit(company)), ["company"]).drop("company")


# --- several companies ------------------------------------------------------------------


def _company_series(
    spark: SparkSession,
    base_dir: str,
    names: Sequence[str],
    timeframe: str,
    begin: int,
    end: int,
) -> DataFrame:
    names = list(dict.fromkeys(names))
    quotes = _window_quotes(spark, base_dir, names, begin, end)
    listings = ops.company_matches(spark, table(spark, base_dir, "products"), names, RATING_FLOOR)
    ratings = ops.company_ratings(table(spark, base_dir, "reviews"), listings, timeframe, begin, end)
    return ops.rating_vs_close(ratings, quotes, timeframe, ["company"])


MULTI_COMPANY_SERIES_SQL = f"""
WITH {_NAMES}, {_PAIRS_MANY}, {_QUOTES_MANY},
ratings AS (SELECT company, date, avg(overall) AS avgRating FROM pairs GROUP BY company, date)
SELECT r.company, r.date, r.avgRating, q.close FROM ratings r JOIN qw q ON r.company = q.company AND r.date = q.date
"""


def multi_company_series(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Daily rating beside close for several companies, one long table keyed by company."""
    return _company_series(spark, base_dir, companies, "day", begin, end)


def _bucket_sql(expr: str) -> str:
    return f"""
WITH {_NAMES}, {_PAIRS_MANY}, {_QUOTES_MANY},
ratings AS (SELECT company, {expr} AS d, avg(overall) AS avgRating FROM pairs GROUP BY ALL),
closes AS (SELECT company, {expr} AS d, avg(close) AS close FROM qw GROUP BY ALL)
SELECT r.company, r.d AS date, r.avgRating, c.close FROM ratings r JOIN closes c ON r.company = c.company AND r.d = c.d
"""


MULTI_COMPANY_BY_YEAR_MONTH_SQL = _bucket_sql("strftime(date, '%Y-%m')")
MULTI_COMPANY_BY_10DAYS_SQL = _bucket_sql("substr(strftime(date, '%Y-%m-%d'), 1, 9)")


def multi_company_by_year_month(
    spark: SparkSession, base_dir: str, companies: Sequence[str] = DEFAULT_COMPANIES, **window
) -> DataFrame:
    """Mean rating and mean close per company and calendar month."""
    return _company_series(spark, base_dir, companies, "year_month", **_window(window))


def multi_company_by_10days(
    spark: SparkSession, base_dir: str, companies: Sequence[str] = DEFAULT_COMPANIES, **window
) -> DataFrame:
    """Mean rating and mean close per company and ten-day bucket."""
    return _company_series(spark, base_dir, companies, "10days", **_window(window))


def _window(window: dict) -> dict:
    return {"begin": window.get("begin", DEFAULT_BEGIN), "end": window.get("end", DEFAULT_END)}


def _wide_sql() -> str:
    cols = []
    for n in DEFAULT_COMPANIES:
        cols.append(f"avg(avgRating) FILTER (WHERE company = '{n}') AS rating_{n}")
        cols.append(f"avg(close) FILTER (WHERE company = '{n}') AS close_{n}")
    nonnull = " AND ".join(
        f"rating_{n} IS NOT NULL AND close_{n} IS NOT NULL" for n in DEFAULT_COMPANIES
    )
    return f"""
WITH series AS ({MULTI_COMPANY_SERIES_SQL}),
wide AS (SELECT strftime(date, '%Y-%m-%d') AS date, {", ".join(cols)} FROM series GROUP BY 1)
SELECT * FROM wide WHERE {nonnull}
"""


MULTI_COMPANY_WIDE_SQL = _wide_sql()


def multi_company_wide(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """One row per day (or month) with each company's rating and close side by side.

    Only periods that every company has are kept.
    """
    series = multi_company_series(spark, base_dir, companies, begin, end)
    return ops.wide_by_company(series, companies, timeframe)


RATING_CLOSE_CORRELATION_SQL = f"""
WITH {_NAMES}, series AS ({MULTI_COMPANY_SERIES_SQL}),
stats AS (
  SELECT company, count(*) AS n, corr(avgRating, close) AS r,
         var_pop(avgRating) AS va, var_pop(close) AS vc
  FROM series WHERE avgRating IS NOT NULL AND close IS NOT NULL GROUP BY company)
SELECT n.company, coalesce(s.n, 0) AS n_days,
       CASE WHEN s.n >= 2 AND s.va > 0 AND s.vc > 0 THEN s.r END AS correlation
FROM names n LEFT JOIN stats s ON n.company = s.company
"""


def rating_close_correlation(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Pearson correlation of each company's daily mean rating with its close."""
    series = multi_company_series(spark, base_dir, companies, begin, end)
    return ops.correlation_by_company(series, companies, spark)


def rating_close_confidence(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
    seed: int = 0,
) -> DataFrame:
    """The correlation of each company's ratings with its close, and the 95 % interval it may well lie in.

    ``low`` and ``high`` are null under 30 days and where there is no correlation.
    """
    series = stored(multi_company_series(spark, base_dir, companies, begin, end), "rating_close")
    found = ops.correlation_by_company(series, companies, spark)
    return found.join(correlation_intervals(series, seed), "company", "left")


COMPANY_RATING_VOLATILITY_SQL = f"""
WITH {_NAMES}, series AS ({MULTI_COMPANY_SERIES_SQL}),
per_date AS (
  SELECT company, date, max(avgRating) AS avgRating, min(close) AS close FROM series GROUP BY company, date),
nexts AS (
  SELECT company, date, avgRating, close,
         lead(date) OVER (PARTITION BY company ORDER BY date) AS nd,
         lead(close) OVER (PARTITION BY company ORDER BY date) AS nc
  FROM per_date),
changes AS (
  SELECT company, CASE WHEN close = 0 THEN NULL ELSE (nc - close) * 100 / close END AS close_change
  FROM nexts WHERE nd IS NOT NULL),
r AS (SELECT company, count(*) AS n_days, stddev_samp(avgRating) AS rating_stddev FROM per_date GROUP BY company),
c AS (SELECT company, stddev_samp(close_change) AS close_change_stddev FROM changes GROUP BY company)
SELECT n.company, coalesce(r.n_days, 0) AS n_days, r.rating_stddev, c.close_change_stddev
FROM names n LEFT JOIN r ON n.company = r.company LEFT JOIN c ON n.company = c.company
"""


def company_rating_volatility(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """How much each company's daily mean rating and share close move over the window.

    ``company, n_days, rating_stddev, close_change_stddev``: the sample
    standard deviations of the daily mean rating and of the day-to-day
    percent change of the close, over the daily rating-beside-close series.
    """
    series = multi_company_series(spark, base_dir, companies, begin, end)
    return ops.volatility_by_company(series, companies, spark)


COMPANY_SCORECARD_SQL = f"""
WITH {_NAMES}, {_PAIRS_MANY}, {_QUOTES_MANY},
rv AS (SELECT company, count(*) AS reviews, avg(overall) AS avg_rating FROM pairs GROUP BY company),
pr AS (SELECT company, count(DISTINCT asin) AS products FROM m GROUP BY company),
qs AS (SELECT company, count(DISTINCT date) AS trading_days, avg(close) AS mean_close FROM qw GROUP BY company)
SELECT n.company, coalesce(rv.reviews, 0) AS reviews, rv.avg_rating, coalesce(pr.products, 0) AS products,
       coalesce(qs.trading_days, 0) AS trading_days, qs.mean_close
FROM names n LEFT JOIN rv ON n.company = rv.company LEFT JOIN pr ON n.company = pr.company
LEFT JOIN qs ON n.company = qs.company
"""


def company_scorecard(
    spark: SparkSession,
    base_dir: str,
    companies: Sequence[str] = DEFAULT_COMPANIES,
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Companies side by side: review volume, mean rating, products, trading days, mean close."""
    names = list(dict.fromkeys(companies))
    listings = ops.company_matches(spark, table(spark, base_dir, "products"), names, RATING_FLOOR)
    totals = ops.pair_totals(
        in_window(table(spark, base_dir, "reviews"), begin, end), listings, listing_keys=["company"]
    )
    reviews = totals.select(
        "company", "pairs", ops.mean_rating(totals).alias("avg_rating")
    )
    products = listings.groupBy("company").agg(F.count_distinct("asin").alias("products"))
    quotes = _window_quotes(spark, base_dir, names, begin, end)
    # The distinct-day count is its own aggregate: combined with the mean it
    # would make Spark sum the closes in a different order.
    days = quotes.select("company", "date").distinct().groupBy("company").agg(
        F.count(F.lit(1)).alias("trading_days")
    )
    prices = quotes.groupBy("company").agg(F.avg("close").alias("mean_close")).join(days, "company")
    wanted = spark.createDataFrame([(n,) for n in names], "company string")
    out = (
        F.broadcast(wanted)
        .join(reviews, "company", "left")
        .join(products, "company", "left")
        .join(prices, "company", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "company",
        F.coalesce("pairs", zero).alias("reviews"),
        "avg_rating",
        F.coalesce("products", zero).alias("products"),
        F.coalesce("trading_days", zero).alias("trading_days"),
        "mean_close",
    )


COMPANY_MONTHLY_RATINGS_SQL = f"""
WITH m AS (
  SELECT p.asin, c.company FROM products p JOIN companies c
    ON strpos(lower(p.title), ' ' || lower(c.company) || ' ') > 0
  WHERE p.price > 50),
pairs AS (
  SELECT m.company, r.overall, {_UTC_DAY} AS date
  FROM reviews r JOIN m ON r.asin = m.asin WHERE {_R_IN_WINDOW})
SELECT company, strftime(date, '%Y-%m') AS month, count(*) AS reviews, avg(overall) AS avgRating
FROM pairs GROUP BY 1, 2
"""


def company_monthly_ratings(
    spark: SparkSession, base_dir: str, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Every listed company's review count and mean rating per calendar month.

    All companies of the companies table in one pass: product titles are
    matched to names by an equality join on title word spans (a space on
    each side, price above 50), then reviews in the window are weighted by
    matching product rows. Columns ``company, month, reviews, avgRating``.
    """
    listings = ops.all_company_matches(table(spark, base_dir, "products"), table(spark, base_dir, "companies"))
    ratings = ops.company_ratings(table(spark, base_dir, "reviews"), listings, "year_month", begin, end)
    return ratings.select("company", F.col("date").alias("month"), F.col("pairs").alias("reviews"), "avgRating")


# --- quote files ----------------------------------------------------------------------

COMPANY_QUOTE_COVERAGE_SQL = """
WITH per_file AS (
  SELECT quote_file, count(*) AS quote_lines,
         count(*) FILTER (WHERE try_strptime(date, '%Y/%m/%d') IS NULL) AS bad_lines,
         count(DISTINCT CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) AS trading_days,
         min(CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) AS first_date,
         max(CAST(try_strptime(date, '%Y/%m/%d') AS DATE)) AS last_date
  FROM quotes GROUP BY quote_file),
distinct_lines AS (
  SELECT quote_file, count(*) AS d FROM (SELECT DISTINCT * FROM quotes) GROUP BY quote_file)
SELECT c.company, coalesce(p.quote_lines, 0) AS quote_lines, coalesce(p.bad_lines, 0) AS bad_lines,
       coalesce(p.trading_days, 0) AS trading_days, p.first_date, p.last_date,
       coalesce(p.quote_lines - d.d, 0) AS repeated_lines
FROM companies c LEFT JOIN per_file p ON c.quote_file = p.quote_file
LEFT JOIN distinct_lines d ON c.quote_file = d.quote_file
"""


def company_quote_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: quote lines, unparsable lines, trading days, date range and repeated lines."""
    return ops.quote_coverage(table(spark, base_dir, "quotes"), table(spark, base_dir, "companies"))


