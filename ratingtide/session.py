"""Session settings and the shared work folder.

Jobs that keep state (stream checkpoints, upsert logs, curated tables) or cut
lineage write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so a job that loses an executor can
re-read what was written; a machine-local temporary folder would not survive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Dates are computed in UTC, and adaptive execution re-plans joins and
    shuffle partition counts from run-time sizes (broadcasting a side only
    when its measured size is under the threshold, splitting skewed
    partitions of a sort-merge join).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that keeps state must not fall
    back to a folder that only one machine can see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for job state"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/ratingtide/{job}/{uuid.uuid4().hex}"


class Rounds:
    """Tables written round by round under one fresh folder of the shared work folder.

    Each is read back in place of its plan, so a round survives the loss of an
    executor. A table may be read while its successor is written; the one
    before it is then removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._dir, self._written = spark, new_run_dir(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self._dir}/{self._written}")
        if self._written > 1:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._dir}/{self._written - 2}")
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._written += 1
        return self._spark.read.schema(df.schema).parquet(f"{self._dir}/{self._written - 1}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the written table instead of computing it again, also
    after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
