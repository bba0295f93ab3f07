"""Readers for the raw formats the data arrives in.

* JSON lines (optionally gzipped) of products, reviews and tweets.
* Quote files: quoted CSV with a header, one file per listed company.
* Whole-text collections: one document per file.
* Key/value lines: a JSON pair ``[key, value]`` per line, whose value is a
  text, an integer list or an object.

Each reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from ratingtide.schemas import RAW_QUOTES


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Nested JSON records, one per line, with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


_QUOTE_FIELDS = StructType([f for f in RAW_QUOTES.fields if f.name != "quote_file"])


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw quote lines of one or many CSV files, tagged with their file name.

    A file written in parts is a folder ``quote_file=NAME``; its lines get that name.

    Every field stays text; parsing happens in the quote loader so that bad
    lines can be counted and dropped in one place.
    """
    df = (
        spark.read.schema(_QUOTE_FIELDS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )

    def decoded(name: Column) -> Column:
        """Spark gives names as in a URL, where only a plus sign stands for itself."""
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("_metadata.file_path", r"/quote_file=([^/]+)/[^/]*$", 1)
    # Names of such folders are encoded once more.
    name = F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(F.col("_metadata.file_name")))
    return df.select(name.alias("quote_file"), *_QUOTE_FIELDS.names)


def _file_name(path: str) -> str:
    """A listed path as rows give it: with one slash after the scheme of local files."""
    return re.sub("^file:/+", "file:/", path)


def count_text_files(spark: SparkSession, path: str) -> int:
    """How many files a folder of texts holds, empty ones too; none is read."""
    return len(spark.read.text(path, wholetext=True).inputFiles())


def read_whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text files as one ``(doc_id, text)`` row per file.

    ``doc_id`` is the file's path as a URL. Spark leaves out files of zero bytes
    when it reads. Those are the files it lists but has no size of, and they get
    an empty text; no text is read for that.
    """
    files = spark.read.text(path, wholetext=True)
    texts = files.select(F.col("_metadata.file_path").alias("doc_id"), F.col("value").alias("text"))
    sized = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path"))
    empty = {_file_name(name) for name in files.inputFiles()} - {_file_name(row[0]) for row in sized.toLocalIterator()}
    if not empty:
        return texts
    return texts.unionByName(spark.createDataFrame([(name, "") for name in sorted(empty)], "doc_id string, text string"))


def read_key_values(spark: SparkSession, path: str, value_type: DataType) -> DataFrame:
    """``[key, value]`` JSON lines as ``(key, value)`` with a typed value.

    A text value keeps its exact characters; numbers keep all 64 bits.
    """
    line = F.col("value")
    key = F.get_json_object(line, "$[0]")
    raw_value = F.get_json_object(line, "$[1]")
    if isinstance(value_type, StringType):
        value = raw_value
    else:
        value = F.from_json(raw_value, value_type)
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))


def read_page_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``[title, page text]`` lines as a corpus of ``(doc_id, text)``."""
    kv = read_key_values(spark, path, StringType())
    return kv.select(F.col("key").alias("doc_id"), F.col("value").alias("text"))


def read_number_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``[id, [integers]]`` lines as ``(batch_id, values)``."""
    kv = read_key_values(spark, path, ArrayType(LongType()))
    return kv.select(
        F.col("key").cast("bigint").alias("batch_id"), F.col("value").alias("values")
    )

