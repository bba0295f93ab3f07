"""Review operators: product selection, review windows, pairs and rating aggregates.

A *pair* is a review in the time window joined on ``asin`` to one matching
product row; a review counts once per matching product row. Aggregates over
pairs never build the pairs: each review is weighted by the number of
matching product rows of its asin. A company's matching products are
usually few and are then broadcast after a size check, so reviews are
filtered where they are read; beyond the check, reviews are first reduced
to one row per ``(asin, key)`` inside each task before the join. Either way
a product holding a large share of all reviews never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.dates import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    check_timeframe,
    epoch_to_date,
    period_key,
)
from ratingtide.functions.matching import names_company
from ratingtide.operators.joins import MAX_BROADCAST_ROWS, has_at_most

REVIEW_COLUMNS = ("asin", "overall", "summary", "unixReviewTime", "reviewTime")
PRODUCT_COLUMNS = ("asin", "title", "price")


def matching_products(
    products: DataFrame, company: str, floor: float = 50.0, mode: str = "word"
) -> DataFrame:
    """Product rows whose title names the company and whose price exceeds ``floor``.

    Repeated product rows are kept; null titles and prices never match.
    """
    cond = names_company("title", company, mode) & (F.col("price") > F.lit(float(floor)))
    return products.filter(cond)


def select_products(products: DataFrame, company: str, floor: float = 50.0) -> DataFrame:
    """``asin, title, price`` of products naming the company as a separate word."""
    return matching_products(products, company, floor, "word").select(*PRODUCT_COLUMNS)


def select_products_substring(products: DataFrame, company: str, floor: float = 100.0) -> DataFrame:
    """``asin, title, price`` of products naming the company anywhere in the title."""
    return matching_products(products, company, floor, "substring").select(*PRODUCT_COLUMNS)


def in_window(reviews: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> DataFrame:
    """Reviews with ``begin < unixReviewTime < end``; rows on a bound are dropped.

    The comparison is on the stored epoch column, so it reaches the scan.
    """
    t = F.col("unixReviewTime")
    return reviews.filter((t > F.lit(int(begin))) & (t < F.lit(int(end))))


def select_reviews(reviews: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> DataFrame:
    """``asin, overall, date`` of reviews in the window, ``date`` the UTC day."""
    return in_window(reviews, begin, end).select(
        "asin", "overall", epoch_to_date("unixReviewTime").alias("date")
    )


def reviews_mentioning(
    reviews: DataFrame, company: str, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Reviews in the window whose text names the company as a separate word."""
    return in_window(reviews, begin, end).filter(names_company("reviewText", company, "word")).select(
        "asin", "overall", "reviewText", epoch_to_date("unixReviewTime").alias("date")
    )


def company_reviews(
    reviews: DataFrame, products: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join reviews to (already selected) product rows on ``asin``.

    One row per pair: ``asin, overall, summary, unixReviewTime, reviewTime,
    title, price``. Product rows that pass a size check are broadcast, so the
    reviews are joined where they are read; a larger selection is joined by
    a shuffle, with adaptive execution splitting skewed partitions.
    """
    selected = products.select(*PRODUCT_COLUMNS)
    if has_at_most(selected, max_broadcast_rows):
        selected = F.broadcast(selected)
    return reviews.select(*REVIEW_COLUMNS).join(selected, "asin").select(*REVIEW_COLUMNS, "title", "price")


def few(matched: DataFrame) -> bool:
    """Whether matching product rows are few enough to broadcast their listings.

    Checked on the rows themselves (a scan that stops early, no shuffle);
    listings per asin are never more than the rows.
    """
    return has_at_most(matched, MAX_BROADCAST_ROWS)


def listings_per_asin(products: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Number of product rows per asin (and per any extra key such as company)."""
    return products.groupBy("asin", *extra_keys).agg(F.count(F.lit(1)).alias("listings"))


def pair_totals(
    reviews: DataFrame,
    listings: DataFrame,
    keys: Sequence[Column] = (),
    listing_keys: Sequence[str] = (),
    with_time: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Totals over pairs per key, without materialising the pairs.

    ``reviews`` are reviews already restricted to the window; ``listings`` has
    ``asin, listings`` (plus ``listing_keys``, e.g. company). ``keys`` are
    expressions over review columns, each with an alias. The result has the
    key columns, ``listing_keys``, ``pairs`` (all pairs), ``rated`` (pairs with
    a rating), ``rating_sum`` and optionally ``time_sum`` (exact decimal).

    When the listings pass a size check (``broadcast``; by default the
    listings themselves are checked) they are broadcast and joined inside
    each scan task, so only reviews of matching products are aggregated and
    nothing but per-key partial totals is shuffled. Otherwise reviews are
    first reduced to one row per ``(asin, key)`` inside each task and then
    joined, so a product with a huge share of reviews is still one partial
    row per task.
    """
    w = F.col("listings")
    if broadcast is None:
        broadcast = has_at_most(listings)
    if broadcast:
        joined = reviews.join(F.broadcast(listings), "asin")
        out = [
            F.sum(w).alias("pairs"),
            F.sum(F.when(F.col("overall").isNotNull(), w)).alias("rated"),
            F.sum(F.col("overall") * w).alias("rating_sum"),
        ]
        if with_time:
            out.append(F.sum(F.col("unixReviewTime").cast("decimal(38,0)") * w.cast("decimal(38,0)")).alias("time_sum"))
        totals = joined.groupBy(*keys, *listing_keys).agg(*out)
        return totals.withColumn("rated", F.coalesce("rated", F.lit(0)).cast("bigint"))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count("overall").alias("n_rated"),
        F.sum("overall").alias("s_rating"),
    ]
    if with_time:
        aggs.append(F.sum(F.col("unixReviewTime").cast("decimal(38,0)")).alias("s_time"))
    per_asin = reviews.groupBy("asin", *keys).agg(*aggs)
    joined = per_asin.join(listings, "asin")
    grouped = [c for c in per_asin.columns if c not in ("asin", "n", "n_rated", "s_rating", "s_time")]
    out = [
        F.sum(F.col("n") * w).alias("pairs"),
        F.sum(F.col("n_rated") * w).alias("rated"),
        F.sum(F.col("s_rating") * w).alias("rating_sum"),
    ]
    if with_time:
        out.append(F.sum(F.col("s_time") * w.cast("decimal(38,0)")).alias("time_sum"))
    return joined.groupBy(*grouped, *listing_keys).agg(*out)


def mean_rating(totals: DataFrame) -> Column:
    """Mean rating of a ``pair_totals`` row; null when no pair has a rating."""
    return F.try_divide(F.col("rating_sum"), F.col("rated").cast("double"))


def rating_by_period(
    reviews: DataFrame,
    matched: DataFrame,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Per period of the UTC review date: ``date, pairs, avgRating``.

    ``matched`` are matching product rows. Periods with no pair are absent.
    """
    check_timeframe(timeframe)
    key = period_key(epoch_to_date("unixReviewTime"), timeframe).alias("date")
    totals = pair_totals(in_window(reviews, begin, end), listings_per_asin(matched), [key], broadcast=few(matched))
    return totals.select("date", F.col("pairs"), mean_rating(totals).alias("avgRating"))


def avg_rating(reviews: DataFrame, matched: DataFrame, timeframe: str = "day", **window) -> DataFrame:
    """Mean rating per period: ``date, avgRating``."""
    return rating_by_period(reviews, matched, timeframe, **window).select("date", "avgRating")


def count_reviews(reviews: DataFrame, matched: DataFrame, timeframe: str = "day", **window) -> DataFrame:
    """Pairs per period: ``date, count``; pairs with a null rating count too."""
    return rating_by_period(reviews, matched, timeframe, **window).select(
        "date", F.col("pairs").alias("count")
    )


def count_pairs(
    reviews: DataFrame, matched: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Exact number of pairs: one row ``count`` (0 when there are none)."""
    totals = pair_totals(in_window(reviews, begin, end), listings_per_asin(matched), broadcast=few(matched))
    return totals.select(F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("count"))


def overall_rating(
    reviews: DataFrame, matched: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """One mean rating over all pairs: ``avgRating``, null when there are none.

    Each product row is joined once, so a product listed twice weighs twice.
    """
    totals = pair_totals(in_window(reviews, begin, end), listings_per_asin(matched), broadcast=few(matched))
    return totals.select(mean_rating(totals).alias("avgRating"))


def rating_by_review_time(
    reviews: DataFrame, matched: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END
) -> DataFrame:
    """Per review-day label: ``reviewTime, avgRating, avgtime`` (mean epoch seconds)."""
    totals = pair_totals(
        in_window(reviews, begin, end),
        listings_per_asin(matched),
        [F.col("reviewTime")],
        with_time=True,
        broadcast=few(matched),
    )
    return totals.select(
        "reviewTime",
        mean_rating(totals).alias("avgRating"),
        (F.col("time_sum").cast("double") / F.col("pairs")).alias("avgtime"),
    )


def first_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column in turn, nulls first.

    A repeatable handful for inspection; planned as a top-k, so each task
    keeps only its own first ``n`` rows.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(int(n))


def sample_pairs(reviews: DataFrame, products: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Each pair kept independently with probability ``fraction``.

    Equal pairs are counted and numbered, and a pair is kept when a hash of the
    seed, its content and its number falls under the fraction. The sample thus
    depends on the seed and the rows alone, not on files or tasks, and repeated
    rows are still drawn independently.
    """
    if not 0.0 <= float(fraction) <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    listed = products.select(*PRODUCT_COLUMNS)
    pairs = reviews.select(*REVIEW_COLUMNS).join(F.broadcast(listed) if has_at_most(listed) else listed, "asin")
    columns = [*REVIEW_COLUMNS, "title", "price"]
    copies = pairs.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    numbered = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    h = F.xxhash64(F.lit(int(seed)), *columns, "copy").bitwiseAND(F.lit((1 << 53) - 1))
    return numbered.filter(h.cast("double") / F.lit(float(1 << 53)) < F.lit(float(fraction))).select(*columns)
