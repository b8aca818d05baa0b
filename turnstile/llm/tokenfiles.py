"""Token ids of a corpus as binary blocks, with document boundaries in near-minimal space.

A token store is a folder of Parquet files, so that Spark writes, commits and
reads it on any file system. Each row is one block of whole documents, in
ascending order of document id:

* ``part``, ``block``: the block's place; blocks in this order make up the corpus
* ``offset``: ids in the blocks of this part before this one
* ``doc_ids``: the documents' ids
* ``ends``: where each document ends in the block, Elias-Fano encoded
* ``width``, ``ids``: all ids, concatenated, little-endian, 2 or 4 bytes each
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import cut, stored

#: Ids after which a block ends; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Most text chunks whose ids a worker remembers, and characters that it splits at once.
REMEMBERED = 1_000_000
HELD_CHARS = 1 << 20
#: New words that are encoded as one string.
JOINED_WORDS = 500

#: Bytes of a bit vector that share one count of the set bits before them.
GROUP = 32

BLOCKS = "part int, block int, offset long, n_tokens long, doc_ids array<long>, ends binary, width int, ids binary"


class EliasFano:
    """Ascending integers below ``bound`` in about 2 + log2(bound / n) bits each.

    The lower bits of each value are packed; the upper bits are the gaps between
    set bits of a bit vector, where ``select`` finds the i-th set bit.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        # Set bits before every group of bytes: an eighth of the bit vector's size.
        self._groups = np.append(high, np.zeros(-len(high) % GROUP, np.uint8)).reshape(-1, GROUP)
        self._before = np.cumsum(np.bitwise_count(self._groups).sum(1, dtype=np.uint32), dtype=np.uint32)
        self._before = np.append(np.zeros(1, np.uint32), self._before)

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        bound = int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (bound // max(1, len(values))).bit_length() - 1)
        places = np.arange(low_bits)
        low = np.packbits((values[:, None] >> places & 1).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros(len(values) + (bound >> low_bits) + 1, np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(len(values), low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at these places, in any order."""
        index = np.asarray(index, np.int64)
        if len(index) > 1 << 14:
            return np.concatenate([self.select(index[at:at + (1 << 14)]) for at in range(0, len(index), 1 << 14)])
        group = np.searchsorted(self._before, index, side="right") - 1
        bits = np.unpackbits(self._groups[group], axis=1, bitorder="little")
        bit = (np.cumsum(bits, axis=1, dtype=np.uint16) > (index - self._before[group])[:, None]).argmax(1)
        places = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[places >> 3] >> (places & 7) & 1).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return group * 8 * GROUP + bit - index << self.low_bits | low

    def to_bytes(self) -> bytes:
        return np.array([self.count, self.low_bits, len(self.low)], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits, size = np.frombuffer(data, "<i8", 3).tolist()
        rest = np.frombuffer(data, np.uint8, offset=24)
        return cls(count, low_bits, rest[:size], rest[size:])


class Encoder:
    """Ids of whole texts from a byte-level BPE tokenizer file of the ``tokenizers`` library.

    Such a tokenizer never joins a blank to the word before it, so a text may be
    encoded in chunks that each end before a word's blank. Chunks repeat a lot;
    their ids are remembered. New ones are encoded in long strings, which is faster, and the ids
    are told apart by the bytes that each stands for.
    """

    _CHUNK = re.compile(" *[^ ]+| +")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = self.tokenizer.get_added_tokens_decoder()
        self.bytes_of = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            # A character of an ordinary token stands for one byte.
            self.bytes_of[number] = len(token.encode()) if number in special else len(token)
        self.known: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        if "  " in text or "\0" in text:
            return self._CHUNK.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, new: set[str]) -> None:
        # Words after one blank stand in any text as they do here.
        words = [w for w in new if w[:1] == " " and w[1:2] not in ("", " ")]
        others = list(new.difference(words))
        groups = [words[at:at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)] + [[w] for w in others]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum([len(w.encode()) for w in group])
            cuts = (4 * np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, side="right")).tolist()
            flat = ids.tobytes()
            self.known.update((w, flat[a:b]) for w, a, b in zip(group, [0, *cuts], cuts))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; none for null and empty ones."""
        group: list[list[str]] = []
        held = 0

        def done() -> Iterator[bytes]:
            self._learn(set().union(*group).difference(self.known))
            for chunks in group:
                yield b"".join(map(self.known.__getitem__, chunks))
            if len(self.known) > REMEMBERED:
                self.known.clear()

        for text in texts:
            group.append(self.chunks(text or ""))
            held += len(text or "")
            if held >= HELD_CHARS:
                yield from done()
                group, held = [], 0
        yield from done()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each worker process, so that its memory serves every task."""
    return Encoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id``, and store the blocks; returns the store as read back.

    Documents are range-partitioned and sorted by ``key`` (null keys first,
    equal keys by text), so every row has its own place. A null text counts as
    empty and holds ``end_id`` alone. An empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t")).repartitionByRange("id").sortWithinPartitions("id", "t")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4").tobytes()
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            ends = EliasFano.encode(np.cumsum([len(t) // 4 for t in texts]))
            row = {"part": part, "block": number, "offset": offset, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "ends": ends.to_bytes(), "width": width, "ids": ids.astype(f"<u{width}").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, offset, size = number + 1, offset + size, 0
                    doc_ids, texts = [], []
        if texts:
            yield block()

    return stored(ordered.mapInArrow(blocks, BLOCKS), "tokens")


_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("width", pa.int32()), ("ids", pa.binary())])


def read_tokens(store: DataFrame) -> DataFrame:
    """Documents of a token store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    # One row for each write task: their running sum is small whatever the corpus.
    parts = cut(store.groupBy("part").agg(F.sum("n_tokens").alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = EliasFano.from_bytes(row["ends"])
                ends = ends.select(np.arange(ends.count))
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = store.join(F.broadcast(starts), "part").select((F.col("base") + F.col("offset")).alias("start"), "doc_ids", "ends", "width", "ids")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_layout(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back, and give each one's place and checksum."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, end_id=2)
    return read_tokens(store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
