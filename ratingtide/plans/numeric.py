"""Named integer-batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingtide.operators import numeric as ops
from ratingtide.plans.common import table

_VALUES = '(SELECT batch_id, unnest("values") AS v FROM number_batches)'

GLOBAL_MAX_SQL = f"SELECT max(v) AS max_value FROM {_VALUES}"


def global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest integer over all batches."""
    return ops.global_max(table(spark, base_dir, "number_batches"))


GLOBAL_SORT_SQL = f"SELECT row_number() OVER (ORDER BY v) AS pos, v AS value FROM {_VALUES} WHERE v IS NOT NULL"


def global_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """All integers in one ascending order with their positions, duplicates kept."""
    return ops.global_sort(table(spark, base_dir, "number_batches"))


BATCH_INTEGER_STATS_SQL = f"""
SELECT b.batch_id, count(e.v) AS n, count(DISTINCT e.v) AS distinct_values, min(e.v) AS min_value,
       max(e.v) AS max_value, CAST(sum(CAST(e.v AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM number_batches b LEFT JOIN {_VALUES} e ON b.batch_id = e.batch_id GROUP BY b.batch_id
"""


def batch_integer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch count, minimum, maximum, exact sum and distinct count of its integers."""
    return ops.batch_stats(table(spark, base_dir, "number_batches"))
