"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingtide.llm.blocks import flat_chars, text_blocks

ORDERS = (2, 3)
BUCKET_BITS = 15
SMOOTHING = 0.5
UNKNOWN = "und"
# A text this much less likely per n-gram than the language's own (in natural logarithms) is in none that the model knows.
# Texts of known languages stay above -2, those of others fall below -4.5. Fewer n-grams than this tell nothing.
WORST_FIT = -4.0
LEAST_GRAMS = 200
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# ASCII characters that are no letters count as blanks, so digits and punctuation carry no language.
_BLANKED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


@dataclass
class LanguageModel:
    """Log-probabilities of each n-gram bucket (rows: languages) and of each language; ``usual`` is their mean over a language's texts."""

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray
    usual: np.ndarray


def _buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram that begins at each character; where texts begin."""
    chars, bounds = flat_chars(pc.utf8_lower(pc.fill_null(texts, "")))
    ascii_ = chars < 128
    chars = np.where(ascii_, _BLANKED[np.where(ascii_, chars, 0)], chars)
    padded = np.concatenate((chars, np.full(max(ORDERS), 32, np.uint32)))
    found = []
    for n in ORDERS:
        h = np.full(len(chars), n, np.uint32)
        for k in range(n):
            h = (h ^ padded[k : k + len(chars)]) * _MULTIPLIERS[k]
            h ^= h >> np.uint32(15)
        found.append((h * _MULTIPLIERS[3]) >> np.uint32(32 - BUCKET_BITS))
    return found, bounds


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of every row that has both.

    Each task counts n-gram buckets of its rows; the driver receives sums, at
    most one number for each language and bucket. Without any usable row the
    model knows no language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            coded = block.column("lang").dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            grams, bounds = _buckets(block.column("text"))
            at = np.repeat(codes.astype(np.int64) << BUCKET_BITS, np.diff(bounds))
            n = sum(np.bincount(at + g, minlength=len(names) << BUCKET_BITS) for g in grams)
            for name, row in zip(names, n.reshape(len(names), -1), strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            full = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full), pa.array(row[full])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow().to_pandas()
    prior = dict(rows.groupBy("lang").count().collect())
    languages = sorted(prior)
    grams = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    for k, name in enumerate(languages):
        own = found[found["lang"] == name]
        grams[k, own["bucket"].to_numpy()] += own["n"].to_numpy()
    own, grams = grams - SMOOTHING, np.log(grams / grams.sum(1, keepdims=True)) if languages else grams
    usual = (own * grams).sum(1) / np.maximum(own.sum(1), 1)
    share = np.array([prior[x] for x in languages], float)
    return LanguageModel(languages, grams.astype(np.float32), np.log(share / max(share.sum(), 1)), usual)


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the probability of that language given the text, and ``fit``.

    ``fit`` tells how well the text fits that language at all: the mean
    log-probability of its n-grams less that of the language's own texts. It is
    null for texts too short to tell. ``score`` only compares known languages.
    ``keep`` names the columns of ``docs`` to return, by default all of them.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language. Columns of ``docs`` named like the
    new ones are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score", "fit")
    keep = docs.columns if keep is None else list(keep)
    names = np.array([*model.languages, UNKNOWN], object)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text = block.column("text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, sure, fit = np.full(len(text), len(names) - 1), np.zeros(len(text)), np.full(len(text), np.nan)
            if model.languages and letters.any():
                grams, bounds = _buckets(text)
                total = np.empty((len(text), len(model.languages)))
                sums = np.zeros(len(grams[0]) + 1)
                for k, row in enumerate(model.grams):
                    np.cumsum(sum(row[g] for g in grams), dtype=np.float64, out=sums[1:])
                    total[:, k] = sums[bounds[1:]] - sums[bounds[:-1]] + model.prior[k]
                size, first = np.diff(bounds) * len(grams), total.argmax(1)
                mean = (total.max(1) - model.prior[first]) / np.maximum(size, 1) - model.usual[first]
                fit = np.where(letters & (size >= LEAST_GRAMS), mean, fit)
                total -= total.max(1, keepdims=True)
                best = np.where(letters, first, best)
                sure = np.where(letters, 1 / np.exp(total).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(sure), pa.array(fit, mask=np.isnan(fit))], [*keep, "lang_pred", "score", "fit"])

    schema = StructType(docs.select(*keep).schema.fields).add("lang_pred", "string").add("score", "double").add("fit", "double")
    return docs.mapInArrow(score, schema)


def in_known_language() -> Column:
    """Whether a row of ``identify`` is in a language that the model knows; short texts with a letter count as such."""
    return (F.col("lang_pred") != UNKNOWN) & F.coalesce(F.col("fit") >= WORST_FIT, F.lit(True))
