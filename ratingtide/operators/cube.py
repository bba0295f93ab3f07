"""Review counts and mean ratings by company, category and month, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date, period_key
from ratingtide.operators.market import all_company_matches


def product_groups(products: DataFrame, companies: DataFrame, floor: float = 50.0) -> DataFrame:
    """``asin, companies, categories``: the companies its titles name above the price floor, and its top categories."""
    named = all_company_matches(products, companies, floor).groupBy("asin").agg(F.collect_set("company").alias("companies"))
    tops = products.select("asin", F.explode("categories").alias("path")).select("asin", F.get("path", F.lit(0)).alias("top"))
    return named.join(tops.groupBy("asin").agg(F.collect_set("top").alias("categories")), "asin", "full")


def rating_cube(reviews: DataFrame, groups: DataFrame) -> DataFrame:
    """``company, category, month, reviews, avg_rating``; null stands for all.

    A review counts once in each combination, however many companies, categories
    or rows its product has. Reviews are first summed per product and month, so
    only these sums meet the products and are spread over the combinations.
    """
    month = period_key(epoch_to_date("unixReviewTime"), "year_month").alias("month")
    sums = reviews.groupBy("asin", month).agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("total")
    )
    every = F.array(F.lit(None).cast("string"))
    with_all = lambda names: F.explode(F.concat(every, F.coalesce(names, F.array().cast("array<string>"))))
    spread = (
        sums.join(groups, "asin", "left")
        .withColumn("company", with_all(F.col("companies")))
        .withColumn("category", with_all(F.col("categories")))
        .withColumn("month", with_all(F.array("month")))
    )
    return spread.groupBy("company", "category", "month").agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("total"), F.sum("rated").cast("double")).alias("avg_rating")
    )
