"""Spelling variants of a corpus: words that differ in one character, grouped by the common one.

Two words one error apart agree in one half. So each word is looked up twice in an
index of the vocabulary: once its first half must match exactly and one error is allowed in the
second, once the other way round. The index is an FM-index: a match is an interval of ranks
among the sorted suffixes of the vocabulary, with words set apart by a delimiter, and matching one more
character narrows the interval by two look-ups. The same search over reversed words serves the
other direction. Words of one index share their first (or last) characters, which every match must
share too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import cut, stored

#: Words with Latin letters up to U+00FF, after A-Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Fewest characters of a word; each half then has three at least.
SHORTEST = 6
#: Stands before and after each word in an index.
DELIMITER = 1
#: Words of one index at most, and words looked up in it at once.
INDEXED_WORDS, ASKED_WORDS = 100_000, 10_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000


class SuffixRanks:
    """FM-index of words, each between two delimiters, for matching them from their first character on."""

    def __init__(self, words: list[str]):
        # Steps go from right to left, so the text is held backwards. A zero ends it.
        joined = np.frombuffer(("\0\1" + "\1".join(words) + "\1").encode("utf-32-le"), np.uint32).astype(np.int64)
        text = joined[::-1]
        self.size = size = len(text)
        order = _suffix_order(text)
        self.last = text[order - 1]
        # Sorted by character, then by rank: where a character's rank falls here is its rank among all suffixes.
        self.keys = np.sort(self.last * size + np.arange(size))
        self.letters = np.unique(text)[2:]
        # The word before the delimiter with which a match ends.
        self.word_of = (np.cumsum(joined == DELIMITER) - 2)[::-1][order]

    def step(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of matches with one more character; empty where there is none."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with each letter that follows its matches."""
        width = high - low
        few = np.flatnonzero(width <= len(self.letters))
        own = np.repeat(few, width[few])
        at = np.arange(len(own)) - np.repeat(np.cumsum(width[few]) - width[few], width[few]) + low[own]
        pairs = [np.unique(own << 21 | self.last[at])]
        many = np.flatnonzero(width > len(self.letters))
        for letter in self.letters if len(many) else ():
            a, b = self.step(low[many], high[many], letter)
            pairs.append(many[a < b] << 21 | letter)
        pairs = np.concatenate(pairs)
        pairs = pairs[pairs & (1 << 21) - 1 > DELIMITER]
        return pairs >> 21, pairs & (1 << 21) - 1


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of a text's suffixes in sorted order, by doubling the length that decides."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-length or None] = rank[length:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def one_error_apart(index: SuffixRanks, asked: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number in ``asked``, number of the indexed word) one error apart, that agree in the first ``exact`` characters.

    An error is one inserted, deleted or replaced character.
    """
    length, exact = np.array([len(w) for w in asked]), np.array(exact)
    letters = np.full((len(asked), length.max() + 1), DELIMITER)
    for i, word in enumerate(asked):
        letters[i, :len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    who, place = np.arange(len(asked)), np.zeros(len(asked), np.int64)
    low, high = index.step(np.zeros_like(who), np.full_like(who, index.size), DELIMITER)
    erring = []
    while len(who):
        # Beyond the exact part, an error may come next.
        free = np.flatnonzero(place >= exact[who])
        if len(free):
            own, letter = index.following(low[free], high[free])
            own = free[own]
            a, b = index.step(low[own], high[own], letter)
            inside = place[own] < length[who[own]]
            other = inside & (letters[who[own], place[own]] != letter)
            skip = free[place[free] < length[who[free]]]
            erring += [(who[own], place[own], a, b), (who[own][other], place[own][other] + 1, a[other], b[other]),
                       (who[skip], place[skip] + 1, low[skip], high[skip])]
        low, high = index.step(low, high, letters[who, place])
        on = (low < high) & (place < length[who])
        who, place, low, high = who[on], place[on] + 1, low[on], high[on]
    who, place, low, high = map(np.concatenate, zip(*erring))
    found = []
    while len(who):
        # After the last character comes the delimiter.
        low, high = index.step(low, high, letters[who, place])
        on = low < high
        done = on & (place == length[who])
        found.append(who[done] * index.size + index.word_of[low[done]])
        on &= ~done
        who, place, low, high = who[on], place[on] + 1, low[on], high[on]
    pairs = np.unique(np.concatenate(found))
    return pairs // index.size, pairs % index.size


def _near_words(rows: pa.Table) -> pa.Table:
    """For words of one index: how many are near each asked one, and the most frequent of them."""
    backwards = rows["backwards"][0].as_py()
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    indexed, asked = rows.filter(rows["indexed"]), rows.filter(rows["asked"])
    out = {"word": [], "near": [], "best_n": [], "best": []}
    words, counts, asked = indexed["word"].to_pylist(), indexed["n"].to_pylist(), asked["word"].to_pylist()
    index = SuffixRanks([turn(w) for w in words]) if words else None
    for start in range(0, len(asked) if words else 0, ASKED_WORDS):
        part = asked[start:start + ASKED_WORDS]
        half = [len(w) - len(w) // 2 if backwards else len(w) // 2 for w in part]
        near: dict[int, list[tuple[int, str]]] = {}
        for i, j in zip(*(side.tolist() for side in one_error_apart(index, [turn(w) for w in part], half))):
            # Pairs that agree in the first half too are found forwards.
            if not (backwards and words[j].startswith(part[i][:len(part[i]) // 2])):
                near.setdefault(i, []).append((-counts[j], words[j]))
        for i, others in near.items():
            n, best = min(others)
            for column, value in zip(out.values(), (part[i], len(others), -n, best)):
                column.append(value)
    return pa.table(out, pa.schema([("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())]))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every word in all texts: (word, n). Null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                # Lower-casing bytes changes A-Z alone.
                total.update(WORD.findall((value.as_py() or b"").lower().decode()))
                if len(total) > COUNTED_WORDS:
                    yield flushed()
                    total = Counter()
        yield flushed()

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_index(words: DataFrame, backwards: bool) -> DataFrame:
    """The words of each index, and those to look up in it.

    Indexes hold words by a hash of their first (backwards: last) three characters. Where too many share
    these, they are spread over several indexes, and the words to look up over as many blocks.
    """
    words = words.withColumn("start", F.substring("word", -3 if backwards else 1, 3))
    sizes = words.groupBy("start").agg(F.ceil(F.count(F.lit(1)) / INDEXED_WORDS).alias("blocks"))
    spread = words.join(sizes, "start")
    buckets = F.ceil(words.agg(F.count(F.lit(1))).scalar() * 8 / INDEXED_WORDS)
    few = spread.where("blocks = 1").select(F.pmod(F.xxhash64("start"), buckets).cast("string").alias("bucket"), F.lit(0).alias("i"), F.lit(0).alias("j"),
                                            "word", "n", F.lit(True).alias("indexed"), F.lit(True).alias("asked"))
    block, every = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    many = spread.where("blocks > 1").withColumns({"block": block, "every": every})
    indexed = many.select(F.col("start").alias("bucket"), F.explode("every").alias("i"), F.col("block").alias("j"), "word", "n", F.lit(True), F.lit(False))
    asked = many.select(F.col("start").alias("bucket"), F.col("block").alias("i"), F.explode("every").alias("j"), "word", "n", F.lit(False), F.lit(True))
    return few.union(indexed).union(asked).withColumn("backwards", F.lit(backwards))


def spelling_variants(docs: DataFrame, text: str = "text", least: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``SHORTEST`` characters or more with ``least`` occurrences, and the form it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``. Near words differ by one inserted, deleted or
    replaced character. The form is the near word with most occurrences (ties: the smallest by code point), if it has at
    least ``times`` as many as the word; else null. ``root`` follows the forms to the last one. Without words the result is empty.
    """
    words = stored(word_counts(docs, text).where((F.char_length("word") >= SHORTEST) & (F.col("n") >= least)), "words")
    groups = _by_index(words, False).unionByName(_by_index(words, True)).groupBy("backwards", "bucket", "i", "j")
    near = groups.applyInArrow(_near_words, "word string, near long, best_n long, best string")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b"))
    common = -F.col("b.less") >= F.col("n") * times
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("b.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("b.less")).alias("form_n")), "word-forms")
    # Each form is several times as frequent as its variant, so chains are short. Each pass doubles the steps taken.
    ends, most, steps = found.where("form is not null").select("word", F.col("form").alias("root")), found.agg(F.max("n")).first()[0] or 1, 1
    while times ** steps <= most:
        ends = cut(ends.join(ends.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                   .select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
