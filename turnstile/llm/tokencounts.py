"""Token counts of texts, by dynamic programming over a trie of their words.

Counting needs no ids. The distinct words of a batch are visited in the order of
a trie that holds them, so what was computed for a prefix serves every word that
starts with it. The state of a node is the last piece of its prefix's encoding
and the number of pieces up to there; the state at a word's end is its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.pieces import Pieces, load_pieces
from turnstile.llm.sentencepieces import HELD_CHARS, default_model

#: Words whose counts a worker remembers, and new words put in one trie.
REMEMBERED = 800_000
TRIE_WORDS = 200_000


class Counter:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, int] = {}

    def count_words(self, words: list[str]) -> Iterator[tuple[str, int]]:
        """Each word with the number of its tokens."""
        ids, stable, longest = self.pieces.ids, self.pieces.stable, self.pieces.longest
        last, count, before = [self.pieces.start], [0], ""
        for word in sorted(words):
            # Down to the node that the word before shares with this one.
            depth = min(len(word), len(before))
            while word[:depth] != before[:depth]:
                depth -= 1
            del last[depth + 1:], count[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = ids.get(word[start:end])
                    if piece is not None and stable(last[start], piece):
                        last.append(piece)
                        count.append(count[start] + 1)
                        break
                else:
                    last.append(self.pieces.unknown)
                    count.append(count[end - 1] + len(self.pieces.spelled(word[end - 1])))
            before = word
            yield word, count[-1]

    def count(self, texts: list[str | None]) -> Iterator[int]:
        """Tokens of each text; 0 for null and empty ones."""
        group: list[list[str]] = []
        new: set[str] = set()
        held = 0

        def done() -> Iterator[int]:
            self.known.update(self.count_words(list(new)))
            for words in group:
                yield sum(map(self.known.__getitem__, words))
            if len(self.known) > REMEMBERED:
                self.known.clear()

        for text in texts:
            group.append(self.pieces.words(text))
            new.update(set(group[-1]).difference(self.known))
            held += len(text or "")
            if len(new) >= TRIE_WORDS or held >= HELD_CHARS:
                yield from done()
                group, new, held = [], set(), 0
        yield from done()


@lru_cache(maxsize=1)
def _counter(model: bytes) -> Counter:
    """One counter for each worker process, so that its memory serves every task."""
    return Counter(load_pieces(model))


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens``, the length of the text's encoding by a SentencePiece model of type BPE.

    Whole texts count; null and empty ones have 0 tokens. One row in, one row out.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = np.fromiter(counter.count(batch.column(1).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts)], ["id", "n_tokens"])

    schema = rows.select("id", F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(counted, schema).toDF(key, "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file or default_model())
