"""Language identification in two steps: language family, then language.

Texts are described by the relative frequency of their letter trigrams, hashed
into a fixed number of slots. One linear support vector machine per pair of
families votes on the family; within it, one per pair of its languages votes on
the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

SLOTS = 1 << 12
#: Least cosine between the trigrams of a text and of a language. Low, as short and
#: repetitive texts are far from the average too.
LIKENESS = 0.05
#: Texts from which a language must be learnt before a text can be found unlike it.
PROFILE_TEXTS = 20
#: Characters that are scored at once; bounds a task's memory beside its longest text.
BLOCK_CHARS = 1 << 20
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram slots of all texts in a row, and how many each text has.

    A trigram counts where its middle character is a letter; everything that is
    not a letter reads as a blank.
    """
    codes = np.frombuffer(" ".join(["", *(t.lower() for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTER[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    middle = np.flatnonzero(letter[1:-1]) + 1
    mixed = codes[middle - 1] * np.uint32(0x9E3779B1) ^ codes[middle] * np.uint32(0x85EBCA77) ^ codes[middle + 1] * np.uint32(0xC2B2AE3D)
    slots = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - SLOTS.bit_length() + 1)
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    return slots, np.diff(np.searchsorted(middle, ends, side="right"), prepend=0)


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``BLOCK_CHARS``; null reads as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= BLOCK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def fit_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, then bias, of a linear support vector machine with squared hinge loss.

    ``side`` is +1 or -1; both sides weigh the same however many rows they have.
    Accelerated gradient descent over all rows.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(x.dtype)
    rate = 0.5 / ((x * x).sum(1) @ weight + penalty)
    now = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(1, steps + 1):
        short = np.maximum(0, 1 - side * (x @ ahead))
        then = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * side * short))
        ahead = then + (step - 1) / (step + 2) * (then - now)
        now = then
    return now


class LanguageModel:
    """Machines by pair of classes: of families, and of the languages within each family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        family = np.array([FAMILY_OF.get(code, code) for code in langs], object)
        langs = np.array(langs, object)
        self.families = sorted(set(family))
        self.members = {name: sorted(set(langs[family == name])) for name in self.families}
        self.pairs: list[tuple[str, str]] = []
        rows = []
        for labels, classes in [(family, self.families), *((langs, self.members[f]) for f in self.families)]:
            for a, b in combinations(classes, 2):
                own = (labels == a) | (labels == b)
                rows.append(fit_svm(x[own], np.where(labels[own] == a, 1, -1).astype(x.dtype)))
                self.pairs.append((a, b))
        rows = np.array(rows, np.float32).reshape(len(self.pairs), SLOTS + 1)
        self.weights, self.bias = np.ascontiguousarray(rows[:, :SLOTS]), rows[:, SLOTS]
        self.family_pairs = len(self.families) * (len(self.families) - 1) // 2
        means = {code: x[langs == code].mean(0) for code in set(langs) if (langs == code).sum() >= PROFILE_TEXTS}
        self.profiled = set(means)
        self.profiles = np.array([mean / max(1e-9, np.linalg.norm(mean)) for mean in means.values()]).reshape(-1, SLOTS)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence (0 to 1) of each text; ``und``, 0 without letters."""
        langs: list[str] = []
        scores: list[float] = []
        for group in _blocks(texts):
            slots, sizes = _trigrams(group)
            starts = np.minimum(np.cumsum(sizes) - sizes, max(0, len(slots) - 1))
            margins = [self._means(w, slots, starts, sizes) + b for w, b in zip(self.weights, self.bias)]
            margins = np.array(margins).reshape(len(self.pairs), len(group))
            for i, size in enumerate(sizes):
                lang, score = self._decide(margins[:, i]) if size and self.families else ("und", 0.0)
                langs.append(lang)
                scores.append(score)
        return langs, scores

    def recognise(self, texts: list[str | None]) -> list[bool]:
        """Whether each text has letters, and trigrams like those of any language learnt.

        If too little was learnt of its predicted language to tell, letters are enough.
        """
        langs, known = iter(self.predict(texts)[0]), []
        for group in _blocks(texts):
            slots, sizes = _trigrams(group)
            for own, lang in zip(np.split(slots, np.cumsum(sizes)[:-1]), langs):
                counts = np.bincount(own, minlength=SLOTS).astype(np.float32)
                known.append(len(own) > 0 and (lang not in self.profiled or bool((self.profiles @ counts).max() >= LIKENESS * np.linalg.norm(counts))))
        return known

    @staticmethod
    def _means(weights: np.ndarray, slots: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        if not len(slots):
            return np.zeros(len(sizes))
        sums = np.add.reduceat(weights[slots], starts, dtype=np.float64)
        return _SCALE * sums / np.maximum(sizes, 1)

    def _decide(self, margins: np.ndarray) -> tuple[str, float]:
        of = lambda classes, pairs: _vote(classes, [(a, b, m) for (a, b), m in pairs if a in classes and b in classes])
        both = list(zip(self.pairs, margins.tolist()))
        family, sure = of(self.families, both[: self.family_pairs])
        lang, more = of(self.members[family], both[self.family_pairs:])
        return lang, sure * more


#: Relative frequencies are this much larger as features, so that margins near 1 need no huge weights.
_SCALE = 30.0


def _vote(classes: list[str], margins: list[tuple[str, str, float]]) -> tuple[str, float]:
    """The class that wins most pairs (ties: by summed margin, then by name), and the
    probability of its closest win."""
    if len(classes) == 1:
        return classes[0], 1.0
    won = dict.fromkeys(classes, 0)
    total = dict.fromkeys(classes, 0.0)
    for a, b, m in margins:
        won[a if m >= 0 else b] += 1
        total[a] += m
        total[b] -= m
    best = min(classes, key=lambda c: (-won[c], -total[c], c))
    least = min(m if a == best else -m for a, b, m in margins if best in (a, b))
    return best, float(1 / (1 + np.exp(-3 * np.clip(least, -50, 50))))


def _features(texts: list[str | None]) -> list[bytes]:
    """Relative trigram frequencies of each text, as 32-bit floats."""
    rows = []
    for group in _blocks(texts):
        slots, sizes = _trigrams(group)
        for own in np.split(slots, np.cumsum(sizes)[:-1]):
            rows.append((_SCALE * np.bincount(own, minlength=SLOTS) / max(1, len(own))).astype(np.float32).tobytes())
    return rows


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", per_language: int = 1000) -> LanguageModel:
    """Fit on a sample of about ``per_language`` documents of each language.

    The sample is drawn by a hash of ``key`` over all rows with a text and a
    language. The driver receives one row of ``SLOTS`` frequencies for each
    sampled document. Rows without a text or language are ignored; without any
    row, the model answers ``und``.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    sizes = dict(rows.groupBy("l").count().collect())
    share = F.create_map(*(F.lit(x) for c, n in sizes.items() for x in (c, min(1.0, per_language / n)))) if sizes else None
    if share is None:
        return LanguageModel(np.zeros((0, SLOTS), np.float32), [])
    drawn = rows.where(F.pmod(F.xxhash64("k", "t"), F.lit(1 << 20)) < share[F.col("l")] * (1 << 20)).select("t", "l")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_features(batch["t"].to_pylist()), pa.binary()), batch["l"]], ["x", "l"])

    table = drawn.mapInArrow(described, "x binary, l string").toArrow().sort_by([("l", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, SLOTS)
    return LanguageModel(x, table["l"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, then ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0. One row in, one row out, so repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text).alias("t"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = shared.value.predict(batch["t"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("t").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predicted, schema).toDF(*keep, "lang_pred", "score")


def recognised(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language that ``model`` recognises."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Python sees the texts alone, and returns one value for each.
    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.recognise(texts.to_pylist()), pa.bool_())

    return docs.where(known(text))


HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(f"not ({HELD_OUT})"))
    out = identify_language(docs, model, ["doc_id"])
    return out.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")
