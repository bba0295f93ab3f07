"""A keyed table kept current by a streaming query, without a table format.

Each micro-batch writes the rows it changed into its own folder
``batch=<id>``; readers take, per key, the row of the highest batch. A
micro-batch replayed after a failure overwrites its own folder with the same
rows, so replays never double count, and the query's checkpoint makes a
restarted query resume after the last committed batch.

At intervals the whole table is also written to ``upto=<id>``. Readers start
from the latest such folder and read only the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

COMPACT_EVERY = 50


class UpsertTable:
    """Latest row per key over the folders under ``path``."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed rows; idempotent per batch id."""
        changed.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(changed.sparkSession, int(batch_id))

    def _written(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the finished ``kind=<number>`` folders, in order."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def _latest(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        within = [n for n in self._written(spark, "upto") if last is None or n < last]
        base = within[-1] if within else -1
        batches = [n for n in self._written(spark, "batch") if n > base and (last is None or n <= last)]
        rows = spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0))
        if within:
            rows = spark.read.schema(self.schema).parquet(f"{self.path}/upto={base}").withColumn("batch", F.lit(base))
        if batches:
            own = spark.read.schema(StructType([*self.schema.fields, StructField("batch", IntegerType())])).option("basePath", self.path)
            rows = rows.unionByName(own.parquet(*[f"{self.path}/batch={n}" for n in batches]))
        values = [c for c in self.schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("row"))
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in values]).select(*self.schema.names)

    def compact(self, spark: SparkSession, last: int) -> None:
        """Write the table as it stands after batch ``last``; the folders it replaces stay, unread."""
        self._latest(spark, last).write.mode("overwrite").parquet(f"{self.path}/upto={last}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key, from the latest batch that changed it."""
        return self._latest(spark)
