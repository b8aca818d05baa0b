"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are written one after the other and indexed by a
suffix array. A binary search for every piece of the vocabulary gives the range
of its occurrences, each of which is an edge from where it starts to where it
ends. The edges, sorted by their place in their word, are then relaxed for all
words at once: an edge reaches its end if its piece may follow the piece that
reached its start.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.pieces import Pieces, load_pieces

#: New characters indexed at once, characters held until then, and words beyond which a worker
#: forgets all but those of its last texts; they bound its memory.
INDEXED_CHARS = 1 << 18
HELD_CHARS = 1 << 21
REMEMBERED = 200_000
#: Texts whose ids and decoded text a worker holds before it hands them on.
TEXTS_AT_ONCE = 1000


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the ``depth`` or more characters that follow them."""
    used = np.zeros(int(codes.max()) + 1, np.int64)
    used[codes] = 1
    # Characters by their place among those used take few bits each, so the first sort is by several.
    bits = max(int(used.sum()).bit_length(), 1)
    letter = np.concatenate([np.cumsum(used)[codes], np.zeros(62 // bits, np.int64)])
    width = min(62 // bits, depth)
    rank = np.zeros(len(codes), np.int64)
    for i in range(width):
        rank = rank << bits | letter[i:i + len(codes)]
    while True:
        order = np.argsort(rank)
        if width >= depth:
            return order.astype(np.int32)
        ranked = rank[order]
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        rank = rank * (len(codes) + 1) + after
        width *= 2


class Encoder:
    """Encodes words; the search table of the pieces is made once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        names = sorted(pieces.ids)
        self.found = np.array([pieces.ids[n] for n in names], np.int32)
        #: The first and the last text that starts with each piece, as far as the longest piece goes.
        self.lowest = np.array(names, f"<U{pieces.longest}")
        self.highest = np.array([n.ljust(pieces.longest, chr(sys.maxunicode)) for n in names])
        self.length_of = np.ones(pieces.size + 2, np.int64)
        self.length_of[self.found] = [len(n) for n in names]
        self.pairs = np.full(1 << 21, -1, np.int64)
        self.known: dict[str, bytes] = {}

    def _ranges(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First suffix that starts with each piece, and the first one after those."""
        # Suffixes at the very end are looked at beyond it.
        codes = np.concatenate([codes, np.zeros(self.pieces.longest - 1, codes.dtype)]).astype("<u4")
        heads = np.lib.stride_tricks.sliding_window_view(codes, self.pieces.longest)[order].view(self.lowest.dtype)[:, 0]
        return np.searchsorted(heads, self.lowest), np.searchsorted(heads, self.highest, "right")

    def _stable(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``Pieces.stable`` for arrays; a table by hash remembers pair and answer."""
        pair = before.astype(np.int64) * (self.pieces.size + 2) + piece
        slot = (pair * 0x9E3779B1 >> 7) & len(self.pairs) - 1
        held = self.pairs[slot]
        missing = held >> 1 != pair
        if missing.any():
            new, place = np.unique(pair[missing], return_inverse=True)
            answers = np.array([self.pieces.stable(*divmod(p, self.pieces.size + 2)) for p in new.tolist()])
            held[missing] = new[place] << 1 | answers[place]
            self.pairs[slot[missing]] = held[missing]
        return (held & 1).astype(bool)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (not empty), as little-endian 32-bit integers."""
        text = "\0".join(words) + "\0" * (self.pieces.longest + 1)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        order = suffix_array(codes, self.pieces.longest)
        low, high = self._ranges(codes, order)
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, piece = order[at], np.repeat(self.found, count)

        sizes = np.array([len(w) for w in words])
        firsts = np.cumsum(sizes + 1) - sizes - 1
        inside = np.arange(firsts[-1] + sizes[-1]) - np.repeat(firsts, sizes + 1)[: firsts[-1] + sizes[-1]]
        # A character that is no piece by itself has an edge of its own.
        alone = np.ones(len(inside), bool)
        alone[firsts[1:] - 1] = False
        alone[start[self.length_of[piece] == 1]] = False
        alone = np.flatnonzero(alone)
        start = np.concatenate([start, alone.astype(np.int32)])
        piece = np.concatenate([piece, np.full(len(alone), self.pieces.unknown, np.int32)])

        by_place = np.argsort(inside[start], kind="stable")
        start, piece = start[by_place], piece[by_place]
        last = np.full(len(codes), -1, np.int32)
        last[firsts] = self.pieces.start
        steps = np.cumsum(np.bincount(inside[start]))
        for a, b in zip([0, *steps[:-1]], steps):
            before = last[start[a:b]]
            reached = before >= 0
            begin, own, before = start[a:b][reached], piece[a:b][reached], before[reached]
            good = (own == self.pieces.unknown) | self._stable(before, own)
            last[begin[good] + self.length_of[own[good]]] = own[good]
        return self._walk_back(words, firsts, sizes, last)

    def _walk_back(self, words: list[str], firsts: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Pieces of each word, from its end to its start."""
        word, at = np.arange(len(words)), firsts + sizes
        places, owners, found = [], [], []
        while len(word):
            own = last[at]
            owners.append(word)
            places.append(at)
            found.append(own)
            at = at - self.length_of[own]
            on = at > firsts[word]
            word, at = word[on], at[on]
        owner, found = np.concatenate(owners), np.concatenate(found)
        order = np.argsort(np.concatenate(places), kind="stable")
        owner, found = owner[order], found[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        flat = found.astype("<i4").tobytes()
        out = [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in np.unique(owner[found == self.pieces.unknown]).tolist():
            ids, at = [], 0
            for own in np.frombuffer(out[i], "<i4").tolist():
                size = int(self.length_of[own])
                ids += self.pieces.spelled(words[i][at:at + size]) if own == self.pieces.unknown else [own]
                at += size
            out[i] = np.array(ids, "<i4").tobytes()
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; none for null and empty ones."""
        group: list[list[str]] = []
        new: list[str] = []
        size = held = 0

        def done() -> Iterator[bytes]:
            if new:
                self.known.update(zip(new, self.encode_words(new)))
            for words in group:
                yield b"".join(map(self.known.__getitem__, words))
            if len(self.known) > REMEMBERED:  # what these texts hold is likely to come again
                self.known = {word: self.known[word] for words in group for word in words}

        for text in texts:
            words = self.pieces.words(text)
            group.append(words)
            held += len(text or "")
            unseen = set(words).difference(self.known)
            self.known.update(dict.fromkeys(unseen, b""))
            new += unseen
            size += sum(map(len, unseen)) + len(unseen)
            if size >= INDEXED_CHARS or held >= HELD_CHARS:
                yield from done()
                group, new, size, held = [], [], 0, 0
        yield from done()


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for each worker process, so that its memory serves every task."""
    return Encoder(load_pieces(model))


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str], text: str = "text", decoded: bool = False) -> DataFrame:
    """Columns ``keep`` of every row, then ``token_ids``, the ids of its whole text.

    The ids are those of the ``sentencepiece`` library for a model of type BPE.
    Null and empty texts have none. One row in, one row out. With ``decoded``, the text of the
    ids follows, made by the same worker as by ``decode_pieces``.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text).alias("t"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, len(whole), TEXTS_AT_ONCE)):
            ids = list(encoder.encode(batch.column(len(keep)).to_pylist()))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))]
            if decoded:
                columns.append(pa.array((encoder.pieces.decode(np.frombuffer(x, "<i4").tolist()) for x in ids), pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *added])

    added = ["token_ids", "decoded"] if decoded else ["token_ids"]
    schema = rows.drop("t").withColumns(dict(zip(added, (F.array(F.lit(0)), F.lit(""))))).schema
    return rows.mapInArrow(encoded, schema).toDF(*keep, *added)


def decode_pieces(tokens: DataFrame, model_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """All columns, and in ``to`` the text of the ids in ``ids``; empty for null ids."""
    with open(model_file, "rb") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        pieces = load_pieces(shared.value)
        return pd.Series([pieces.decode([] if x is None else x.tolist()) for x in column], dtype=object)

    return tokens.withColumn(to, decoded(F.col(ids)))


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    path = model_file or default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(docs, path, ["doc_id"], decoded=True)
