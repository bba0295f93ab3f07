"""Defaults shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingtide.functions.dates import DEFAULT_BEGIN, DEFAULT_END
from ratingtide.sources.tables import read_table

DEFAULT_COMPANY = "zentora"
# The six companies compared side by side unless the caller names others.
DEFAULT_COMPANIES = ("zentora", "quillix", "marovo", "nyxel", "talvan", "brisko")

# Price floors of the review jobs: counts, then ratings, then the reviews listing.
COUNT_FLOOR = 25.0
RATING_FLOOR = 50.0
LISTING_FLOOR = 100.0

__all__ = [
    "COUNT_FLOOR",
    "DEFAULT_BEGIN",
    "DEFAULT_COMPANIES",
    "DEFAULT_COMPANY",
    "DEFAULT_END",
    "LISTING_FLOOR",
    "RATING_FLOOR",
    "table",
]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
