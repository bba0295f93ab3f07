"""Benchmark decontamination: find benchmark items inside documents.

A document holds an item when some stretch of as many words as the item has is
at least ``MIN_SIMILARITY`` similar to it, by weighted Jaccard similarity of
five-word shingles (a shingle weighs as often as it occurs). The search is done
in three steps, each on what the one before leaves:

1. A stretch can only be that similar if at least that share of its shingles
   occur in some item. Running counts of such shingles leave few stretches.
2. Each of these item-sized windows gets a SimHash fingerprint of its words. A
   multi-index over blocks of the items' fingerprints returns every item of
   that length within ``MAX_BITS`` bits: with five blocks, one of them differs
   in at most ``MAX_BITS // 5`` bits, and all such variants are in the index.
3. The exact similarity is computed for the windows and items that remain.

A window at the least similarity has up to a ninth of its words from elsewhere,
all at its ends. Its fingerprint then differs in 10 of the 64 bits on average, with
a standard deviation of 3; more than ``MAX_BITS`` differ in one of 3,000 such windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.llm.blocks import WORD_BYTES, flat_bytes, mixed, runs, span_hashes, text_blocks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 19
BLOCK_WIDTHS = (13, 13, 13, 13, 12)
# Characters of benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
CHARS_PER_PASS = 1_000_000
_SLOTS = 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in a row, and the number of the first word of each text."""
    data, bounds = flat_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    begins, ends = runs(WORD_BYTES[data], bounds)
    return span_hashes(data, begins, ends), np.searchsorted(begins, bounds)


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` words in a row."""
    count = max(len(words) - n + 1, 0)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = (h ^ words[k : k + count]) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def _prints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes."""
    bits = np.unpackbits(mixed(windows).view(np.uint8).reshape(*windows.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > windows.shape[1], axis=1).view(np.uint64)[:, 0]


def _blocks(prints: np.ndarray) -> Iterator[np.ndarray]:
    at = 0
    for width in BLOCK_WIDTHS:
        yield (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)
        at += width


@dataclass
class _Length:
    """The items of one length in words."""

    words: int
    items: list[int] = field(default_factory=list)
    rows: list[np.ndarray] = field(default_factory=list)

    def index(self) -> None:
        """Sorted variants of each block of the fingerprints, with the item of each."""
        self.size = min(self.words, SHINGLE_WORDS)
        self.shingles = [_shingles(row, self.size) for row in self.rows]
        self.prints = _prints(np.stack(self.rows))
        self.tables = []
        for width, own in zip(BLOCK_WIDTHS, _blocks(self.prints), strict=True):
            flips = [sum(1 << b for b in c) for k in range(MAX_BITS // len(BLOCK_WIDTHS) + 1) for c in combinations(range(width), k)]
            keys = (own[:, None] ^ np.array(flips, np.uint64)).ravel()
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order // len(flips)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) whose fingerprints differ in at most ``MAX_BITS`` bits."""
        pairs = []
        for (keys, owner), own in zip(self.tables, _blocks(prints), strict=True):
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs.append(np.repeat(np.arange(len(own)), n) * len(self.items) + owner[at])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.items))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= MAX_BITS
        return window[close], item[close]


class PassageIndex:
    """Items to look for, by length."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, first = _words(pa.array(texts, pa.string()))
        lengths: dict[int, _Length] = {}
        for k, (item, a, b) in enumerate(zip(ids, first[:-1], first[1:], strict=True)):
            if b > a:
                own = lengths.setdefault(int(b - a), _Length(int(b - a)))
                own.items.append(k)
                own.rows.append(words[a:b])
        self.ids, self.lengths, self.known = ids, list(lengths.values()), {}
        for own in self.lengths:
            own.index()
        for size in {own.size for own in self.lengths}:
            every = np.unique(np.concatenate([s for own in self.lengths if own.size == size for s in own.shingles]))
            slots = np.zeros(1 << _SLOTS, bool)
            slots[every >> np.uint64(64 - _SLOTS)] = True
            self.known[size] = every, slots

    def _in_items(self, words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        """For each shingle of ``size`` words, whether it lies in one text and occurs in an item."""
        every, slots = self.known[size]
        h = _shingles(words, size)
        at = np.flatnonzero(slots[h >> np.uint64(64 - _SLOTS)])
        found = every[np.minimum(np.searchsorted(every, h[at]), len(every) - 1)] == h[at]
        at = at[found]
        inside = np.zeros(len(h), bool)
        inside[at[rows[at] == rows[at + size - 1]]] = True
        return inside

    def find(self, texts: pa.Array, similarity: float) -> dict[str, np.ndarray]:
        """The best stretch for each text and item: ``row, item, similarity, first_word, words``."""
        words, first = _words(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(first))
        found = [np.zeros((0, 5))]
        for size in self.known:
            hit = np.zeros(len(texts), bool)
            hit[rows[np.flatnonzero(self._in_items(words, rows, size))]] = True
            if not hit.any():
                continue
            kept = np.flatnonzero(hit[rows])
            own_words, own_rows = words[kept], rows[kept]
            shingles = _shingles(own_words, size)
            total = np.concatenate(([0], np.cumsum(self._in_items(own_words, own_rows, size))))
            for own in self.lengths:
                n = own.words - size + 1
                if own.size != size or len(shingles) < n:
                    continue
                at = np.flatnonzero(total[n:] - total[:-n] >= similarity * n)
                at = at[own_rows[at] == own_rows[at + own.words - 1]]
                for part in np.array_split(at, max(1, len(at) * own.words >> 18)):
                    if len(part):
                        found += self._verified(own, part, own_words, shingles, kept, own_rows, first, similarity)
        best = np.concatenate(found)
        best = best[np.lexsort((best[:, 3], -best[:, 2], best[:, 1], best[:, 0]))]
        new = np.ones(len(best), bool)
        new[1:] = (best[1:, :2] != best[:-1, :2]).any(1)
        names = ("row", "item", "similarity", "first_word", "words")
        return {x: best[new, k] if x == "similarity" else best[new, k].astype(np.int64) for k, x in enumerate(names)}

    def _verified(
        self,
        own: _Length,
        at: np.ndarray,
        words: np.ndarray,
        shingles: np.ndarray,
        kept: np.ndarray,
        rows: np.ndarray,
        first: np.ndarray,
        similarity: float,
    ) -> Iterator[np.ndarray]:
        """Rows of ``find`` for the windows that begin at ``at`` and pass the index and the exact check."""
        window, item = own.near(_prints(words[at[:, None] + np.arange(own.words)]))
        n = own.words - own.size + 1
        for k in np.unique(item):
            starts = at[window[item == k]]
            every, times = np.unique(own.shingles[k], return_counts=True)
            inner = shingles[starts[:, None] + np.arange(n)]
            place = np.minimum(np.searchsorted(every, inner), len(every) - 1)
            place = np.where(every[place] == inner, place, len(every)) + np.arange(len(starts))[:, None] * (len(every) + 1)
            counts = np.bincount(place.ravel(), minlength=len(starts) * (len(every) + 1)).reshape(len(starts), -1)
            shared = np.minimum(counts[:, :-1], times).sum(1)
            alike = shared / (2 * n - shared)
            good = alike >= similarity
            starts, alike = starts[good], alike[good]
            row = rows[starts]
            yield np.stack((row, np.full(len(row), own.items[k]), alike, kept[starts] - first[row], np.full(len(row), own.words)), 1)


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark's items in parts of about ``CHARS_PER_PASS`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(F.col("text").isNotNull())
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS)
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Each benchmark item found in a document: ``doc_id, item_id, similarity, first_word, words``.

    One row for each document and item, with the most similar stretch, the
    first of equals. Words are runs of letters and digits in any case; items
    of under five words must occur whole. Null and wordless texts and items
    match nothing; repeated documents and items each give their rows.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, words long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for ids, texts in _passes(benchmark):

        def search(batches: Iterable[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(ids, texts)
            for block in text_blocks(batches):
                x = index.find(block.column("text"), similarity)
                items = pa.array(ids, pa.int64()).take(pa.array(x["item"]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(x["row"])), items, *(pa.array(x[c]) for c in ("similarity", "first_word", "words"))],
                    ["doc_id", "item_id", "similarity", "first_word", "words"],
                )

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay as they are."""
    for ids, texts in _passes(benchmark):

        def clean(batches: Iterable[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(ids, texts)
            for block in text_blocks(batches):
                keep = np.ones(block.num_rows, bool)
                keep[index.find(block.column("text"), similarity)["row"]] = False
                yield block.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
