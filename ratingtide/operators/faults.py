"""Faults of input tables, each counted as ``fault, checked, faulty``, and faulty rows set apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date, parse_quote_date
from ratingtide.operators.joins import dealt

REVIEW_FAULTS = ("reviews_without_product", "review_date_mismatch")


def _counted(df: DataFrame, fault: str, checked: Column, faulty: Column) -> DataFrame:
    total = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return df.agg(total(checked).alias("checked"), total(faulty).alias("faulty")).select(F.lit(fault).alias("fault"), "checked", "faulty")


def _keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, ready to be joined to rows that may share one of them."""
    return dealt(df.select(F.col(key).alias("known")).dropna().distinct())


def repeated(df: DataFrame, fault: str, key: Sequence[str]) -> DataFrame:
    """Rows beyond one for each distinct ``key``, nulls being equal."""
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return _counted(sizes, fault, F.sum("n"), F.sum(F.col("n") - 1))


def price_conflicts(products: DataFrame) -> DataFrame:
    """Products whose rows name different prices."""
    prices = products.groupBy("asin").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    return _counted(prices, "price_conflicts", F.count(F.lit(1)), F.count_if(F.col("low") < F.col("high")))


def links(products: DataFrame) -> DataFrame:
    """``asin``: every product named in a co-purchase list."""
    return products.select(F.explode("related.also_bought").alias("asin")).dropna()


def unmatched(df: DataFrame, other: DataFrame, fault: str, key: str) -> DataFrame:
    """Rows whose ``key`` is null or in no row of ``other``."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    joined = sizes.join(_keys(other, key), F.col(key) == F.col("known"), "left")
    return _counted(joined, fault, F.sum("n"), F.sum(F.when(F.col("known").isNull(), F.col("n"))))


def faulty_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews without a product, and those whose written date is not their UTC date, with ``fault``.

    A review with both faults has a row for each.
    """
    joined = reviews.join(_keys(products, "asin"), F.col("asin") == F.col("known"), "left")
    written = F.try_to_date("reviewTime", "M d, yyyy")
    wrong = [F.col("known").isNull(), ~written.eqNullSafe(epoch_to_date("unixReviewTime"))]
    found = F.array_compact(F.array(*[F.when(w, F.lit(f)) for w, f in zip(wrong, REVIEW_FAULTS, strict=True)]))
    return joined.select(*reviews.columns, F.explode(found).alias("fault"))


def share_of(rows: DataFrame, apart: DataFrame, fault: str) -> DataFrame:
    """All ``rows`` as checked, those set ``apart`` for ``fault`` as faulty."""
    bad = apart.filter(F.col("fault") == fault).agg(F.count(F.lit(1)).alias("n"))
    return rows.agg(F.count(F.lit(1)).alias("checked")).join(bad).select(F.lit(fault).alias("fault"), "checked", F.col("n").alias("faulty"))


def split_quotes(lines: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw quote lines with a date and a company, and all others."""
    joined = lines.join(_keys(companies, "quote_file"), F.col("quote_file") == F.col("known"), "left")
    good = F.col("known").isNotNull() & parse_quote_date("date").isNotNull()
    return joined.filter(good).drop("known"), joined.filter(~good).drop("known")
