"""Curated review table: repeated deliveries removed, batches merged idempotently.

The table is Parquet, split into folders by the UTC review month. Merging a
batch appends only the batch's rows that the table does not already hold,
comparing all nine review columns null-safely (lists element by element,
text exactly). Merging the same batch twice therefore adds nothing, and a
late row (an old review delivered now) is simply appended to its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ratingtide.functions.dates import epoch_to_date
from ratingtide.schemas import REVIEWS

_MONTH = "review_month"
_TABLE = StructType([*REVIEWS.fields, StructField(_MONTH, StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(_TABLE).parquet(path).limit(0).collect()
        return True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated reviews: the nine review columns."""
    return spark.read.schema(_TABLE).parquet(path).select(*REVIEWS.names)


def new_rows(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct rows of ``batch`` (all nine columns) that ``existing`` lacks, with their month.

    The month is part of the join key, so only the months a batch touches
    are compared; Spark can prune the other month folders of the table.
    """
    month = F.date_format(epoch_to_date("unixReviewTime"), "yyyy-MM")
    rows = batch.select(*REVIEWS.names).dropDuplicates().withColumn(_MONTH, month)
    if existing is None:
        return rows
    old = existing.select(*[F.col(c).alias(f"old_{c}") for c in (*REVIEWS.names, _MONTH)])
    same = F.col(_MONTH) == F.col(f"old_{_MONTH}")
    for c in REVIEWS.names:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return rows.join(old, same, "left_anti")


def merge_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append the batch's rows that the curated table at ``path`` does not hold yet.

    Rows are range-partitioned by month, review time, product and reviewer
    before the write, so each task writes a contiguous span of months (few
    files per folder) while a busy month or day is still split across tasks.
    """
    existing = None
    if _exists(spark, path):
        # Only the month folders the batch touches are read (a few hundred
        # months at most reach the driver).
        months = [r[0] for r in batch.select(
            F.date_format(epoch_to_date("unixReviewTime"), "yyyy-MM")).distinct().collect()]
        existing = spark.read.schema(_TABLE).parquet(path).filter(F.col(_MONTH).isin(months))
    fresh = new_rows(batch, existing).repartitionByRange(_MONTH, "unixReviewTime", "asin", "reviewerID")
    fresh.write.mode("append").partitionBy(_MONTH).parquet(path)
