"""Writers for job results.

All writers are distributed: each task writes its own part file. A single
output file is produced only when the caller asks for it, because it funnels
the whole result through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Typed columnar table (Parquet), optionally split into folders by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per result row and line."""
    df.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text line per result row, the row rendered as a JSON object."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode(mode).text(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Delimited text, with or without a header line."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", header).option("sep", sep).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";", single_file: bool = False) -> None:
    """Values joined by ``sep``, without a header."""
    write_csv(df, path, header=False, sep=sep, single_file=single_file)


def write_per_company(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One output folder per company (``company=<name>``), JSON lines inside."""
    df.write.mode(mode).partitionBy("company").json(path)


def write_company_files(
    df: DataFrame, path: str, order: Sequence[Column | str], header: bool, sep: str, mode: str = "overwrite"
) -> None:
    """One folder per company with one delimited file, its lines in ``order``.

    Each company's lines are written by one task, so this suits series of at
    most a few lines per day, not raw rows.
    """
    in_order = df.repartition("company").sortWithinPartitions("company", *order)
    in_order.write.mode(mode).partitionBy("company").options(header=header, sep=sep).csv(path)


def write_whole_texts(df: DataFrame, path: str) -> None:
    """One text file per distinct ``name`` in ``path``, holding the ``text`` of all its rows and nothing between them.

    Rows follow each other in any order; a null text adds nothing. One task
    writes a file, piece by piece, so a file may be larger than memory. ``path``
    is a folder that every executor can reach: an absolute path, or a URI of a
    store that Arrow opens (``file``, ``hdfs``, ``s3``, ``gs``). A file gets its
    name when it is complete, so a task that is run again leaves no part of one.
    """
    if df.filter(F.col("name").isNull()).limit(1).count():
        raise ValueError("every text needs a name")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        written = 0
        for name, parts in groupby(rows, itemgetter(0)):
            # Readers pass over names that begin with an underscore.
            draft = f"{folder}/_{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                for _, text in parts:
                    out.write((text or "").encode())
            store.move(draft, f"{folder}/{name}")
            written += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    by_name = df.select("name", "text").repartition("name").sortWithinPartitions("name")
    by_name.mapInArrow(write, "files long").agg(F.sum("files")).collect()
