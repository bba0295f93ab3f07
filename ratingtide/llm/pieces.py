"""SentencePiece encoding and decoding of whole texts, with the ids the library itself gives.

A block's text is cut into words, each with the blanks before it; no piece of
the vocabulary crosses such a cut. The distinct words of the block are joined,
and a suffix array over the joined text, sorted as deep as pieces are long,
holds all occurrences of a piece in one range, which a binary search finds.
Occurrences are the edges of the graph of possible segmentations. They are
relaxed piece by piece in the order of the model's merges: an edge is taken
where exactly two neighbouring tokens make up the piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from ratingtide.llm.blocks import flat_bytes, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
# Words repeat more in larger blocks, and each distinct word of a block is segmented once.
BLOCK_BYTES = 6 << 20
# Bytes segmented at once; a longer text is cut where no piece can lie.
PART_BYTES = 6 << 20
_SEARCHED = 1 << 16
_MARK = "▁"
_BLANK = 32
_KEY = 8


@dataclass
class Vocabulary:
    """Pieces by id as bytes, with blanks for the model's blank mark."""

    pieces: list[bytes]
    merges: list[int]
    chars: list[int]
    blanks: dict[int, int]
    bytes_: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-pair model with byte fallback that changes no characters.

    ``path`` defaults to ``MODEL_FILE`` in the folder that TOKENIZER_DIR names.
    It is read on the driver; tasks receive the vocabulary.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = range(model.vocab_size())
    names = [model.id_to_piece(i) for i in size]
    special = [model.is_control(i) or model.is_unknown(i) for i in size]
    bytes_ = np.full(256, model.unk_id())
    for i in size:
        if model.is_byte(i):
            bytes_[int(names[i][3:-1], 16)] = i
    pieces = [b"" if special[i] else x.replace(_MARK, " ").encode() for i, x in enumerate(names)]
    for b, i in enumerate(bytes_.tolist()):
        pieces[i] = bytes([b])
    plain = [i for i in size if not special[i] and not model.is_byte(i)]
    blanks = {len(pieces[i]): i for i in plain if not pieces[i].strip(b" ")}
    merges = sorted((i for i in plain if len(names[i]) > 1 and pieces[i].strip(b" ")), key=lambda i: -model.get_score(i))
    if any(b" " in pieces[i].lstrip(b" ") for i in merges) or len({model.get_score(i) for i in merges}) < len(merges):
        raise ValueError("pieces across words or with equal scores are not supported")
    return Vocabulary(pieces, merges, [i for i in plain if len(names[i]) == 1], blanks, bytes_)


def _keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ``_KEY`` bytes from each position on, as numbers that sort like the text."""
    return np.lib.stride_tricks.sliding_window_view(data, _KEY)[at].copy().view(">u8")[:, 0].astype(np.uint64)


def _key_range(part: bytes) -> tuple[int, int]:
    """The lowest and highest key of texts that begin with ``part``."""
    part = part[:_KEY]
    return int.from_bytes(part.ljust(_KEY, b"\0"), "big"), int.from_bytes(part.ljust(_KEY, b"\xff"), "big")


class Segmenter:
    """Finds and relaxes the pieces of a vocabulary in joined words."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.order = [*vocabulary.chars, *vocabulary.merges]
        texts = [vocabulary.pieces[i] for i in self.order]
        self.low, self.high = (np.array(x, np.uint64) for x in zip(*map(_key_range, texts), strict=True))
        apart = [self.v.pieces[i].decode() for i in (*self.order, *vocabulary.blanks.values())]
        self.neighbours = np.unique(np.array([ord(a) << 32 | ord(b) for t in apart for a, b in pairwise(t)], np.uint64))
        self.overlaps = [any(t[k:] == t[:-k] for k in range(1, len(t))) for t in texts]

    def _occurrences(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece that occurs, in order: its place in ``order`` and the positions."""
        padded = np.concatenate((data, np.zeros(2 * _KEY, np.uint8)))
        keys = _keys(padded, at)
        order = np.argsort(keys)
        keys, suffixes = keys[order], at[order]
        begin, end = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        deeper: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k in np.flatnonzero(end > begin).tolist():
            a, b, piece = int(begin[k]), int(end[k]), self.v.pieces[self.order[k]]
            found = suffixes[a:b]
            if len(piece) > _KEY:
                if a not in deeper:
                    inner = _keys(padded, found + _KEY)
                    inner_order = np.argsort(inner)
                    deeper[a] = inner[inner_order], found[inner_order]
                inner, found = deeper[a]
                low, high = _key_range(piece[_KEY:])
                found = found[np.searchsorted(inner, np.uint64(low)) : np.searchsorted(inner, np.uint64(high), "right")]
                for i in range(2 * _KEY, len(piece)):
                    found = found[found + i < len(data)]
                    found = found[data[found + i] == piece[i]]
            if len(found):
                yield k, found

    def segment(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin.

        ``data`` holds the words' UTF-8 bytes, each word with at least one
        blank in front; ``bounds`` tells where they begin.
        """
        at = np.flatnonzero((data & 0xC0) != 0x80)
        end = np.zeros(len(data) + 1, np.int64)  # of the token that begins at a position; 0: none does
        end[at] = np.append(at[1:], len(data))
        token = np.full(len(data), -1, np.int32)
        token[data == _BLANK] = self.v.blanks[1]
        for k, found in self._occurrences(data, at):
            if k >= len(self.v.chars):
                stop, middle = found + len(self.v.pieces[self.order[k]]), end[found]
                fits = (middle > 0) & (middle < stop) & (end[middle] == stop)
                found, middle, stop = found[fits], middle[fits], stop[fits]
                if self.overlaps[k] and len(found) > 1:
                    found, middle, stop = self._first_of_chains(found, middle, stop)
                end[middle] = 0
                end[found] = stop
            token[found] = self.order[k]
        self._join_blanks(data, bounds, end, token)
        unknown = np.flatnonzero((end[:-1] > 0) & (token < 0))
        lengths = end[unknown] - unknown
        each = np.repeat(unknown - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        end[each] = each + 1
        token[each] = self.v.bytes_[data[each]]
        begins = np.flatnonzero(end[:-1])
        return token[begins], np.searchsorted(begins, bounds)

    @staticmethod
    def _first_of_chains(found: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of edges that each begin in the middle of the one before: the first, third and so on."""
        order = np.argsort(found)
        found, middle, stop = found[order], middle[order], stop[order]
        fresh = np.append(True, found[1:] != middle[:-1])
        place = np.arange(len(found))
        kept = (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0
        return found[kept], middle[kept], stop[kept]

    def _join_blanks(self, data: np.ndarray, bounds: np.ndarray, end: np.ndarray, token: np.ndarray) -> None:
        """Join the blanks left before a word: these pieces come last and from the left."""
        for a, b in self._double(data, bounds):
            alone = int(np.argmax(np.append(token[a:b] != self.v.blanks[1], True)))
            sizes: list[int] = []
            for _ in range(alone):
                sizes.append(1)
                while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.v.blanks:
                    sizes[-2:] = [sizes[-2] + sizes[-1]]
            end[a : a + alone] = 0
            for size in sizes:
                end[a], token[a] = a + size, self.v.blanks[size]
                a += size

    @staticmethod
    def _double(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Words with two blanks or more in front."""
        begins, ends = bounds[:-1], bounds[1:]
        more = np.flatnonzero((ends - begins > 1) & (data[np.minimum(begins + 1, len(data) - 1)] == _BLANK))
        return zip(begins[more].tolist(), ends[more].tolist(), strict=True)

    def _cut(self, data: np.ndarray, at: int) -> int:
        """The first place from ``at`` on between two characters that stand side by side in no piece, else the end.

        No token can lie across it, so both sides are segmented as if together.
        """
        while at < len(data):
            begin = at - 1
            while data[begin] & 0xC0 == 0x80:
                begin -= 1
            end = min(at + _SEARCHED, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            part = data[begin:end]
            chars = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
            free = np.flatnonzero(~np.isin(chars[:-1] << np.uint64(32) | chars[1:], self.neighbours))
            if len(free):
                return begin + int(np.flatnonzero((part & 0xC0) != 0x80)[free[0] + 1])
            at = end
        return len(data)

    def _ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts in a row, and how many come before each of ``bounds``.

        Only the first word may lack a blank in front. It then stays first among
        the distinct words, where none comes before it.
        """
        first = data == _BLANK
        first[1:] &= data[:-1] != _BLANK
        first[bounds[bounds < len(data)]] = True
        begins = np.append(np.flatnonzero(first), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        ids, starts = self.segment(*_joined(coded.dictionary))
        codes = coded.indices.to_numpy()
        counts = np.diff(starts)[codes]
        total = np.concatenate(([0], np.cumsum(counts)))
        out = ids[np.repeat(starts[:-1][codes] - total[:-1], counts) + np.arange(total[-1])]
        return out, total[np.searchsorted(begins, bounds)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; null for null, none for an empty text."""
        marked = pc.binary_join_element_wise("", pc.replace_substring(texts, _MARK, " "), " ")
        data, bounds = flat_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked))
        if not len(data):
            return pa.array([None if x is None else [] for x in texts.to_pylist()], pa.list_(pa.int32()))
        ids, offsets, begin = [], [np.zeros(0, np.int64)], 0
        while begin < len(data):
            end = self._cut(data, begin + PART_BYTES)
            low, high = np.searchsorted(bounds, (begin, end))
            own, places = self._ids(data[begin:end], np.concatenate(([0], bounds[low:high] - begin)))
            offsets.append(places[1:] + sum(map(len, ids)))
            ids.append(own)
            begin = end
        out = np.concatenate(ids)
        offsets = np.concatenate(offsets)
        offsets = np.append(offsets, np.full(len(bounds) - len(offsets), len(out))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out), mask=pc.is_null(texts))


def _joined(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``tokens``.

    A null text has null tokens, an empty text none. ``keep`` names the columns
    to return, by default all; a column named ``tokens`` is replaced.
    """
    docs = docs.drop("tokens")
    keep = docs.columns if keep is None else list(keep)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for block in text_blocks(batches, BLOCK_BYTES):
            tokens = segmenter.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), tokens], [*keep, "tokens"])

    schema = StructType(docs.select(*keep).schema.fields).add("tokens", ArrayType(IntegerType()))
    return docs.mapInArrow(per_batch, schema)


def decode_ids(tokens: pa.Array, pieces: list[bytes]) -> pa.Array:
    """Texts of lists of piece ids; bytes that are no valid UTF-8 become replacement characters."""
    lengths = np.array([*map(len, pieces)])
    begins, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(pieces), np.uint8)
    ids = tokens.flatten().to_numpy(zero_copy_only=False)
    size = lengths[ids]
    total = np.concatenate(([0], np.cumsum(size)))
    data = flat[np.repeat(begins[ids] - total[:-1], size) + np.arange(total[-1])]
    counts = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    bounds = total[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
    texts = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.large_string())
    return pc.if_else(pc.is_null(tokens), None, pc.replace_substring_regex(texts, r"\A ", "")).cast(pa.string())


def decode(docs: DataFrame, vocabulary: Vocabulary, into: str = "decoded", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the text of ``tokens`` in column ``into``; null tokens give null.

    The text equals the one encoded, but for the model's blank mark, which reads as a blank.
    """
    docs = docs.drop(into)
    keep = docs.columns if keep is None else list(keep)
    pieces = vocabulary.pieces

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("tokens")), 0).to_numpy(zero_copy_only=False)
            part = (np.cumsum(counts, dtype=np.int64) - counts) >> 20
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(part)) + 1):
                if len(rows):
                    block = batch.slice(int(rows[0]), len(rows))
                    texts = decode_ids(block.column("tokens"), pieces)
                    yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), texts], [*keep, into])

    return docs.mapInArrow(per_batch, StructType(docs.select(*keep).schema.fields).add(into, StringType()))
