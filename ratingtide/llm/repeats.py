"""Removal of long passages that stand in more than one place, with a count-min prefilter.

A window is a run of ``WINDOW_WORDS`` words. Nearly all windows of a large
collection are unique, and a first pass finds out which cannot repeat. A window
is counted by its anchor, the run of ``ANCHOR_WORDS`` words in it with the
smallest hash. Equal windows have equal anchors at different places, so an
anchor's count is never below its window's, and there are far fewer anchors
than windows. Each partition counts its anchors in a sketch of a few rows of
cells, where other anchors may add to a cell but none is missed. The merged
sketch has one size for any input: a bit for each cell that was hit twice.

The second pass groups just the windows whose cells were all hit twice, by hash.
With more text than the sketch was made for, more windows pass it; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingtide.llm.blocks import flat_bytes, mixed, runs, span_hashes, text_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 18
# Rows of the sketch, and cells of each: 32 MB of bits in all, with few chance hits up to about a billion words.
SKETCH_ROWS = 2
CELL_BITS = 27
# Cells are sent and merged in parts, in which two bytes tell one from another.
_PART_BITS = 16
# Hashes held at once before they are sent.
_HELD = 1 << 20
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def over_runs(x: np.ndarray, n: int, join: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """``join`` over every run of ``n`` entries, by doubling; it gets two neighbouring runs and the length of the second."""
    if len(x) < n:
        return x[:0]
    out, done, part, size = None, 0, x, 1
    while size <= n:
        if n & size:
            out = part if out is None else join(out[: len(part) - done], part[done:], size)
            done += size
        part = join(part[: max(0, len(part) - size)], part[size:], size)
        size *= 2
    return out[: len(x) - n + 1]


def run_hashes(words: np.ndarray, n: int, step: np.uint64 = _STEPS[0]) -> np.ndarray:
    """A hash of every run of ``n`` word hashes."""
    return mixed(over_runs(words, n, lambda a, b, size: a * np.uint64(pow(int(step), size, 1 << 64)) + b))


def _least(a: np.ndarray, b: np.ndarray, _: int) -> np.ndarray:
    return np.minimum(a, b)


def _most(a: np.ndarray, b: np.ndarray, _: int) -> np.ndarray:
    return np.maximum(a, b)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and the number of each text's first word (one more entry: all words)."""
    data, bounds = flat_bytes(texts)
    begins, ends = runs(~_SPACE[data], bounds)
    return mixed(span_hashes(data, begins, ends)), np.searchsorted(begins, bounds)


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the text of each word, and which words begin a window."""
    words, firsts = _words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    whole = np.arange(len(words)) + window <= firsts[1:][text_of]
    return words, text_of, whole


def _cells(anchors: np.ndarray) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield ((anchors >> np.uint64(32 * row)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def window_anchors(words: np.ndarray, whole: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and every place that is an anchor (once for each place)."""
    runs_ = run_hashes(words, anchor)
    found = np.where(whole[: len(words) - window + 1], over_runs(runs_, window - anchor + 1, _least), 0)
    # A place is an anchor if it is the least of any window over it.
    edge = np.zeros(window - anchor, np.uint64)
    return found, runs_[runs_ == over_runs(np.concatenate((edge, found, edge)), window - anchor + 1, _most)]


def _sketch(docs: DataFrame, window: int, anchor: int) -> np.ndarray:
    """One bit for each cell, row after row: whether it was hit at least twice."""
    parts = 1 << (CELL_BITS - _PART_BITS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(anchors: list[np.ndarray]) -> pa.RecordBatch:
            numbers, cells = [], []
            for row, hit in enumerate(_cells(np.concatenate(anchors))):
                hit.sort()
                # A third hit says no more than a second.
                hit = hit[np.concatenate(([True, True], hit[2:] != hit[:-2]))[: len(hit)]]
                cuts = np.searchsorted(hit, np.arange(1, parts) << _PART_BITS)
                for part, own in enumerate(np.split(hit.astype(np.uint16), cuts)):
                    if len(own):
                        numbers.append(row * parts + part)
                        cells.append(own.tobytes())
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(cells, pa.binary())], ["part", "cells"])

        held = []
        for block in text_blocks(batches):
            words, _, whole = _windows(block.column("text"), window)
            if whole.any():
                held.append(window_anchors(words, whole, window, anchor)[1])
            if sum(map(len, held)) >= _HELD:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells"), strict=True):
                more = np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=1 << _PART_BITS)
                hits[part] = np.minimum(hits.get(part, 0) + more, 2).astype(np.uint8)
        if hits:
            bits = [np.packbits(h > 1).tobytes() for h in hits.values()]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.int32()), pa.array(bits, pa.binary())], ["part", "twice"])

    merged = docs.select("text").mapInArrow(count, "part int, cells binary").repartition("part").mapInArrow(merge, "part int, twice binary")
    size = 1 << (_PART_BITS - 3)
    bits = np.zeros(SKETCH_ROWS * parts * size, np.uint8)
    for part, twice in merged.collect():
        bits[part * size : (part + 1) * size] = np.frombuffer(twice, np.uint8)
    return bits


def _repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether every cell of each anchor was hit at least twice."""
    out = np.ones(len(anchors), bool)
    for row, cell in enumerate(_cells(anchors)):
        cell = cell + (row << CELL_BITS)
        out &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return out


_PLACES = "window long, check short, known boolean, text_key long, begin int"


def _repeated_windows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``text_key, begin`` of every window that stands elsewhere too, for rows ``text_key, text``."""
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, window, anchor))

    def sort_out(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """What these windows say of each other: repeated ones need no further search, but one of each is sent on for others.

        So no task gets more than one row of a window from each of these lots, however often it stands there.
        """
        hashes, checks, keys, begins = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.lexsort((checks, hashes))
        hashes, checks, keys, begins = hashes[order], checks[order], keys[order], begins[order]
        first = np.ones(len(order), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
        again = ~(first & np.append(first[1:], True))
        # Those known to repeat need no company, so they are spread by place.
        spread = mixed(keys[again].view(np.uint64) + begins[again].astype(np.uint64) * _STEPS[1])
        known = np.repeat([False, True], [first.sum(), again.sum()])
        columns = [np.concatenate((hashes[first], spread)).view(np.int64), *(np.concatenate((c[first], c[again])) for c in (checks, keys, begins))]
        columns.insert(2, known)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "check", "known", "text_key", "begin"])

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for block in text_blocks(batches):
            words, text_of, whole = _windows(block.column("text"), window)
            if not whole.any():
                continue
            at = np.flatnonzero(whole)
            at = at[_repeated(sketch.value, window_anchors(words, whole, window, anchor)[0][at])]
            firsts = np.searchsorted(text_of, np.arange(block.num_rows))
            check = run_hashes(words, window, _STEPS[1])[at].astype(np.uint16).view(np.int16)
            keys = block.column("text_key").to_numpy(zero_copy_only=False)[text_of[at]]
            held.append((run_hashes(words, window)[at], check, keys, (at - firsts[text_of[at]]).astype(np.int32)))
            if sum(len(h[0]) for h in held) >= _HELD:
                yield sort_out(held)
                held = []
        if held:
            yield sort_out(held)

    found = docs.mapInArrow(candidates, _PLACES)
    places = F.count(F.lit(1)).over(Window.partitionBy("window", "check", "known"))
    return found.withColumn("places", places).filter("known or places > 1").select("text_key", "begin")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every text without the passages that stand in more than one place.

    A word is what lies between ASCII white space. It goes when a window of
    ``window`` words over it starts anywhere else too, in any text, its own
    included, so no copy of a passage stays. What remains is joined by single
    spaces. Windows are those of the texts as given.

    Null and blank texts have no words and give an empty text. Repeated rows are
    copies of each other, so a long one is emptied. Ids may be null or repeated.
    Other columns are ignored. Windows are equal if 80 bits of hashes are.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), "text")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", key)
    places = _repeated_windows(docs.select("text_key", "text"), window, anchor)
    marked = places.groupBy("text_key").agg(F.collect_set("begin").alias("begins"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            kept, counts, removed = [], [], []
            for text, begins in zip(block.column("text").to_pylist(), block.column("begins"), strict=True):
                words = text.encode().split()
                if begins.is_valid:
                    begins = begins.values.to_numpy()
                    covered = np.zeros(len(words) + 1, np.int64)
                    covered[begins] += 1
                    covered[begins + window] -= 1
                    stay = np.cumsum(covered)[:-1] == 0
                    kept.append(b" ".join(w for w, s in zip(words, stay.tolist(), strict=True) if s))
                    removed.append(int(len(words) - stay.sum()))
                else:
                    kept.append(b" ".join(words))
                    removed.append(0)
                counts.append(len(words))
            columns = [block.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    schema = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    schema["doc_id"].dataType = docs.schema["doc_id"].dataType
    return docs.join(marked, "text_key", "left").select("doc_id", "text", "begins").mapInArrow(cut, schema)
