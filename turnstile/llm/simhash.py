"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint has 64 bits; two documents are linked if few of them differ.
Comparing every two fingerprints is avoided by error-correcting codes. The bits
are cut into three segments. If at most three bits differ, then at least two of
the segments differ in one bit at most. Each segment is decoded with the binary
Golay code of length 23, whose 4,096 codewords lie so that every word is within
three bits of exactly one of them. A segment's nearest codeword is therefore
within four bits of the same segment of any such neighbour. So one side of the
join offers the nearest codewords of each two segments, the other side all
codewords within four bits (one or six for a segment), and every pair in reach
meets under a common key of 24 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnstile.llm.components import connected_components
from turnstile.llm.staging import cut, stored

SEED = 42
#: Most differing bits for which the keys are complete.
MAX_BITS = 3
#: First bit and width of each segment; a segment is padded with zeros to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. A shorter text is one shingle. A bit is set if it is set in
    over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    while len(part := np.fromiter((xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 15)), np.dtype("<u8"))):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: 0 for codewords, else what tells the error."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << bit - 11, 0)
    return words


def _error_table() -> np.ndarray:
    """By remainder: the errors of up to four bits that leave it, fewest bits first.

    Six columns; a remainder with a single error repeats it.
    """
    table: list[list[int]] = [[] for _ in range(1 << 11)]
    for size in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)])
        for rest, error in zip(_remainders(errors), errors):
            table[rest].append(int(error))
    return np.array([(row * 6)[:6] if len(row) == 1 else row for row in table])


def segment_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: the 3 it asks for, and those it is found under (3 x 36, some repeated)."""
    near = []
    for first, width in SEGMENTS:
        part = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        # A codeword's index is its upper 12 bits.
        near.append((part[:, None] ^ errors[_remainders(part)]) >> 11)
    asked, offered = [], []
    for number, (a, b) in enumerate(combinations(near, 2)):
        keys = number << 24 | a[:, :, None] << 12 | b[:, None, :]
        asked.append(keys[:, 0, 0])
        offered.append(keys.reshape(len(prints), 36))
    return np.stack(asked, 1), np.hstack(offered)


def _keyed(prints: DataFrame, offered: bool) -> DataFrame:
    """One row for each fingerprint and key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = _error_table()
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                own = part.column(0).to_numpy(zero_copy_only=False)
                table = segment_keys(own.view(np.uint64), errors)[offered]
                table = np.sort(table, 1)
                first = np.hstack([np.ones((len(own), 1), bool), table[:, 1:] != table[:, :-1]])
                yield pa.RecordBatch.from_arrays([pa.array(table[first].astype(np.int32)), pa.array(np.repeat(own, first.sum(1)))], ["key", "p"])

    return prints.select("fp").mapInArrow(keys, "key int, p long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct fingerprints in ``fp`` that differ in ``max_bits`` bits or fewer."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")
    asks = _keyed(prints, False).withColumnRenamed("p", "q")
    pairs = _keyed(prints, True).join(asks, "key").where(f"p != q and bit_count(p ^ q) <= {int(max_bits)}")
    return pairs.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct()


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest ``key`` reachable by links, the document's own included. Copies
    share one fingerprint and are joined through it, so the link search sees each
    fingerprint once. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Rows stay as they are, repeated ones and null keys
    included; a group in which every key is null has a null ``component_id``.
    """

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    prints = stored(rows.mapInArrow(printed, rows.select("id", F.lit(0).cast("long").alias("fp")).schema), "fingerprints")
    distinct = cut(prints.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    found = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    # Both stored, so that the joins can split a group or a fingerprint that very many share.
    smallest = stored(found.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprint-firsts")
    groups = stored(found.join(smallest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits or fewer."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
