"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits. Two documents are linked when their
fingerprints differ in at most ``MAX_BITS`` bits, and linked documents form
groups. To find all links without comparing all pairs, a fingerprint is cut in
two halves: if the whole differs in at most three bits, one half differs in at
most one, half the radius rounded down. Every fingerprint emits, for each
half, all variants within that distance; variants meet the unchanged halves of
the others in a shuffle, and each meeting pair is verified on all 64 bits.
Equal fingerprints are one row in all of this, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratingtide.llm.blocks import text_blocks
from ratingtide.operators.components import component_labels
from ratingtide.operators.joins import dealt
from ratingtide.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_HALF = 32
_ROW = "_row_number"


def simhash(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned integer.

    ASCII letters are lower-cased and words end at ASCII white space. Each run
    of ``words_each`` words is hashed, repeats included (a shorter text as a
    whole); a bit is set when over half of the hashes set it. Null and blank
    texts have fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= words_each:
        hashes = [xxh64_intdigest(line, HASH_SEED)]
    else:
        begins = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        ends = begins[words_each:] - 1
        hashes = [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(begins.tolist(), ends.tolist(), strict=False)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every row of ``docs``."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = np.array([simhash(t, words_each) for t in block.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, "doc_id long, fingerprint long"
    )


def _half(column: str, which: int):
    return F.col(column).bitwiseAND(F.lit((1 << _HALF) - 1)) if which == 0 else F.shiftrightunsigned(column, _HALF)


def close_pairs(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` bits apart: ``a, b``; ``max_bits`` is 0 to 3.

    ``classes`` has one row per fingerprint, in column ``fingerprint``. The
    join always shuffles: Spark takes the size of the variants for that of
    ``classes``, 66 times too small, and would send them all to the driver.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one changed bit find pairs up to 3 bits apart")
    flips = F.array(*[F.lit(x).cast("long") for x in (0, *(1 << i for i in range(_HALF)))])
    home = classes.select(
        F.col("fingerprint").alias("a"),
        F.posexplode(F.array(_half("fingerprint", 0), _half("fingerprint", 1))).alias("half", "key"),
    )
    variants = (
        classes.select("fingerprint", F.explode(flips).alias("flip"))
        .select(
            F.col("fingerprint").alias("b"),
            "flip",
            F.posexplode(F.array(_half("fingerprint", 0), _half("fingerprint", 1))).alias("half", "part"),
        )
        .select("b", "half", F.col("part").bitwiseXOR(F.col("flip")).alias("key"))
    )
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return home.join(variants.hint("merge"), ["half", "key"]).filter(close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and group: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.
    Rows without ``doc_id`` take part but never name a group: where all rows of
    a group lack it, ``component_id`` is null. Repeated rows stay repeated.

    All joins shuffle: each side grows with the documents, and sending one to
    every executor would take the driver's memory.
    """
    prints = stored(fingerprints(docs, words_each), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    labels = component_labels(close_pairs(classes, max_bits).toDF("src", "dst"))
    members = classes.join(labels.hint("merge"), F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    names = dealt(members.groupBy("group").agg(F.min("first_id").alias("component_id")))
    groups = stored(members.join(names.hint("merge"), "group").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so null and repeated ids and
    repeated rows make no difference. A row without ``doc_id`` is kept only
    where its whole group has none.
    """
    numbered = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "fingerprints")
    groups = near_duplicate_groups(numbered.select(F.col(_ROW).alias("doc_id"), "text"), words_each, max_bits)
    ids = numbered.select(_ROW, F.col("doc_id").alias("id"))
    rows = groups.select(F.col("doc_id").alias(_ROW), "component_id").join(ids, _ROW)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", _ROW)).alias("first")
    kept = rows.groupBy("component_id").agg(first).select(f"first.{_ROW}")
    return numbered.join(kept, _ROW, "left_semi").select(*docs.columns)
