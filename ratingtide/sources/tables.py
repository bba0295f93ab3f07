"""Typed access to the columnar input tables.

A data folder holds one Parquet table per entity, ``<folder>/<name>.parquet``
(a file or a folder of part files). Every read declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingtide.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
