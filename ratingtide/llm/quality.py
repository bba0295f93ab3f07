"""Document quality by a linear-chain conditional random field over lines.

Every line is labelled good or bad from what it looks like, what its neighbours
look like, and their labels. A document's quality is the share of its text in
good lines: the marginal probability of each line, weighted by its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingtide.llm.blocks import flat_bytes, runs, span_hashes, text_blocks
from ratingtide.llm.toxicity import labelled_sample, logistic

# Labelled documents that the field is fitted on, at most about this many.
TRAINING_DOCUMENTS = 6_000
# Longer ones are left out of the sample, so that all its lines fit the driver; every text is scored.
TRAINING_LINES = 1_000
TRAINING_STEPS = 120
BLOCK_BYTES = 2 << 20
_LINE = np.arange(256) != 10
_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_KINDS = np.stack(
    [
        [chr(b).isupper() and b < 128 for b in range(256)],
        [chr(b).isdigit() and b < 128 for b in range(256)],
        [b < 128 and b > 32 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?" for b in range(256)],
        [chr(b) in ".,;:?" for b in range(256)],
    ]
)
FEATURES = 11


@dataclass
class Field:
    """Weights of a line's own and neighbouring features for "bad", of equal neighbouring labels, and the final regression."""

    own: np.ndarray
    same: np.ndarray
    line: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that is not empty, its length, and the number of the first line of each text."""
    data, bounds = flat_bytes(texts)
    begins, ends = runs(_LINE[data], bounds)
    if not len(begins):
        return np.zeros((0, FEATURES)), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    length = ends - begins
    shares = []
    for kind in _KINDS:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        shares.append((total[ends] - total[begins]) / length)
    word_begins, word_ends = runs(_WORD[data], bounds)
    first, last = np.searchsorted(word_begins, begins), np.searchsorted(word_begins, ends)
    words = np.maximum(last - first, 1)
    h = span_hashes(data, word_begins, word_ends)
    again = np.concatenate(([0, 0], np.cumsum(h[1:] == h[:-1]))) if len(h) else np.zeros(1)
    repeated = np.where(last > first, again[last] - again[np.minimum(first + 1, len(again) - 1)], 0) / words
    single = np.concatenate(([0], np.cumsum((word_ends - word_begins == 1) & _KINDS[2][data[np.minimum(word_begins, len(data) - 1)]]))) if len(h) else np.zeros(1)
    alone = (single[last] - single[first]) / words
    own = span_hashes(data, begins, ends)
    rows = np.searchsorted(begins, bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(rows)).astype(np.uint64)
    _, at, times = np.unique(own ^ (row * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    look = np.column_stack((*shares, repeated, alone, times[at] > 1, np.minimum(length / words / 20, 2), np.log1p(length) / 8))
    look[:, :6] = np.sqrt(np.maximum(look[:, :6], 0))
    mean = (look[:, 2] + look[:, 4] + look[:, 0]) / 3
    before, after = np.append(0, mean[:-1]), np.append(mean[1:], 0)
    before[rows[:-1][rows[:-1] < len(mean)]] = 0
    after[rows[1:][rows[1:] > 0] - 1] = 0
    return np.column_stack((look, before, after)), length, rows


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 by 2 matrices, one for each entry of the last axis, scaled to a largest entry of 1."""
    out = a[:, :1] * b[:1] + a[:, 1:] * b[1:]
    return out / out.max((0, 1))


def _running(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Products of each text's matrices up to every line; ``place`` is a line's number within its text.

    Stretches double in length each time, so a text of a million lines takes twenty rounds.
    """
    steps, reach = steps.copy(), 1
    while len(at := np.flatnonzero(place >= reach)):
        steps[:, :, at] = _product(steps[:, :, at - reach], steps[:, :, at])
        reach *= 2
    return steps


def marginals(bad: np.ndarray, same: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "bad" for each line, and of each pair of labels (good-good to bad-bad) for it and the next.

    ``bad`` is each line's score for "bad", ``same`` the 2 by 2 scores of
    neighbouring labels, ``rows`` tells where each text begins.
    """
    n, length = len(bad), np.diff(rows)
    emit = np.stack((np.exp(-np.clip(bad, 0, 50)), np.exp(np.clip(bad, -50, 0))))
    move = np.exp(same)
    place = np.arange(n) - np.repeat(rows[:-1], length)
    left = np.repeat(length, length) - 1 - place
    # A step moves from the labels of the line before and weighs those of this one; a first line has none before.
    forward = _running(np.where(place > 0, move[:, :, None], 1.0) * emit, place)[0]
    # Backward, the matrices are those of the line behind, and products run from the end, transposed.
    behind = np.where(left > 0, move[:, :, None] * np.roll(emit, -1, 1), 1.0)
    backward = _running(behind.transpose(1, 0, 2)[:, :, ::-1], left[::-1])[0, :, ::-1]
    both = forward * backward
    at = np.flatnonzero(left > 0)
    pairs = forward[:, None, at] * move[:, :, None] * (backward * emit)[None, :, at + 1]
    return both[1] / both.sum(0), (pairs / pairs.sum((0, 1))).sum(2)


def fit(features: np.ndarray, rows: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field by gradient steps to lines that have their document's label.

    Only documents are labelled, so good lines of bad documents count as bad
    here; they look like the many lines of good documents and stay good.
    """
    x = np.column_stack((np.ones(len(features)), features))
    length = np.diff(rows)
    target = np.repeat(label, length).astype(float)
    inner = np.maximum(length - 1, 0)
    wanted = np.array([[inner[label == 0].sum(), 0], [0, inner[label == 1].sum()]], float)
    w, same = np.zeros(x.shape[1]), np.zeros((2, 2))
    mean, square = np.zeros(len(w) + 4), np.zeros(len(w) + 4)
    for k in range(1, TRAINING_STEPS + 1):
        p, pairs = marginals(x @ w, same, rows)
        slope = np.append(x.T @ (p - target) / len(x), ((pairs - wanted) / len(x)).ravel())
        slope += 1e-4 * np.append(w, same.ravel())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        w, same = w - move[:-4], np.clip(same - move[-4:].reshape(2, 2), -2, 2)
    return w, same


def _summary(features: np.ndarray, length: np.ndarray, rows: np.ndarray, field: Field) -> np.ndarray:
    """For each text a constant, the share of its text in bad lines, and whether it has no line."""
    out = np.zeros((len(rows) - 1, 3))
    out[:, 0] = 1
    if len(features):
        p, _ = marginals(np.column_stack((np.ones(len(features)), features)) @ field.own, field.same, rows)
        sums = np.concatenate((np.zeros((1, 2)), np.cumsum(np.column_stack((p * length, length)), axis=0)))
        total = sums[rows[1:]] - sums[rows[:-1]]
        out[:, 1] = total[:, 0] / np.maximum(total[:, 1], 1)
    out[:, 2] = np.diff(rows) == 0
    return out


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Field:
    """Learn from documents with ``labels.quality``: 1 is good.

    The driver receives numbers for each line of a bounded sample, no texts.
    Without labels every document scores a half.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            look, length, rows = line_features(block.column("text"))
            lines = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(length))
            flat = pa.ListArray.from_arrays(pa.array((rows * FEATURES).astype(np.int32)), pa.array(look.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([block.column("label"), lines, flat], ["label", "lines", "looks"])

    short = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < TRAINING_LINES
    sample = labelled_sample(docs, labels, "quality", most).filter(F.col("text").isNull() | short)
    found = sample.mapInArrow(features, "label int, lines array<long>, looks array<float>").toArrow()
    field = Field(np.zeros(FEATURES + 1), np.zeros((2, 2)), np.zeros(3))
    if not found.num_rows:
        return field
    look = pc.list_flatten(found["looks"]).to_numpy().reshape(-1, FEATURES).astype(float)
    length = pc.list_flatten(found["lines"]).to_numpy()
    rows = np.concatenate(([0], np.cumsum(pc.list_value_length(found["lines"]).to_numpy())))
    good = (found["label"].to_numpy() == 1).astype(int)
    if len(look):
        field.own, field.same = fit(look, rows, 1 - good)
    field.line = logistic(_summary(look, length, rows, field), good.astype(float))
    return field


def score(docs: DataFrame, field: Field, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``bad_share`` of the text.

    Null and blank texts have no bad line and get one score of their own.
    ``keep`` names the columns to return, by default all; columns named like
    the new ones are replaced.
    """
    docs = docs.drop("score", "bad_share")
    keep = docs.columns if keep is None else list(keep)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            x = _summary(*line_features(block.column("text")), field)
            p = 1 / (1 + np.exp(-np.clip(x @ field.line, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(p), pa.array(x[:, 1].copy())], [*keep, "score", "bad_share"])

    return docs.mapInArrow(per_batch, StructType(docs.select(*keep).schema.fields).add("score", "double").add("bad_share", "double"))
