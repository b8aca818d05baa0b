"""Document quality by ordinal regression on graded ratings.

A rated document has a grade: 0 (toxic), 1 (poor) or 2 (good). One weighted sum
of text features places a document on a scale, and ordered thresholds cut the
scale into grades: P(grade > k) = sigmoid(sum - threshold k). All grades share the
weights, so rare grades learn from the others.

Features are the document's distinct words and word shapes, hashed to slots.
Most slots say nothing about quality; an L1 penalty keeps their weights at zero,
so that long texts don't drift by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 18
GRADES = 3
#: Bytes that don't count as the core of a word when its shape is taken.
_EDGE = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))


def features(text: str | None) -> np.ndarray:
    """Hashed slots of a text: its words without punctuation and case, their endings in
    punctuation, the starts of longer words, and how repetitive, upper-case and symbol-rich the text is."""
    data = (text or "").encode()
    words = data.split()
    distinct = set(words)
    cores = {w: w.strip(_EDGE) for w in distinct}
    found = {core.lower() for core in cores.values()}
    found |= {b"\\3" + core[:size] for core in found if len(core) > 5 for size in (4, 5)}
    found |= {b"\\1" + w[len(w.rstrip(_EDGE)):] for w in distinct if w[-1:] in _EDGE_BYTES}
    if words:
        upper = sum(map(bytes.isupper, words)) / len(words)
        bare = sum(not cores[w] for w in words) / len(words)
        found |= {b"\\2repeated%d" % (8 * (1 - len(distinct) / len(words))) if len(words) > 20 else b"\\2short",
                  b"\\2upper%d" % (8 * upper), b"\\2symbols%d" % (8 * bare)}
    return np.unique(np.fromiter((crc32(f) for f in found), np.int64, len(found)) & SLOTS - 1)


_EDGE_BYTES = {bytes([b]) for b in _EDGE}


class OrdinalModel:
    """Shared slot weights and ascending thresholds, fitted by proximal gradient steps.

    Each slot has its own step size, so rare slots learn as fast as common ones.
    """

    def __init__(self, rows: list[np.ndarray], grades: np.ndarray, penalty: float = 0.12, steps: int = 300):
        self.weights = np.zeros(SLOTS, np.float32)
        self.thresholds = np.zeros(GRADES - 1)
        seen = np.bincount(grades, minlength=GRADES)
        if not len(rows):
            return
        # Rare grades weigh as much as common ones.
        weight = (1 / np.maximum(seen, 1))[grades] / (seen > 0).sum()
        above = (grades[:, None] > np.arange(GRADES - 1)).astype(float)
        slots, own = np.unique(np.concatenate(rows), return_inverse=True)
        doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        # With fewer documents, chance alone makes larger slopes.
        penalty = penalty / np.sqrt(len(rows))
        w, cut, speed = np.zeros(len(slots)), np.linspace(-1, 1, GRADES - 1), np.zeros(len(slots))
        for step in range(steps):
            total = np.bincount(doc, w[own], len(rows))
            miss = weight[:, None] * (_sigmoid(total[:, None] - cut) - above)
            slope = np.bincount(own, miss.sum(1)[doc], len(slots))
            speed += slope * slope
            size = 0.3 / np.sqrt(speed + 1e-10)
            w = w - size * slope
            w = np.sign(w) * np.maximum(np.abs(w) - size * penalty, 0)
            cut = np.sort(cut + 2 * miss.sum(0))
        self.weights[slots] = w
        self.thresholds = cut

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) of each text, a column for each k."""
        sums = np.array([self.weights[features(t)].sum(dtype=np.float64) for t in texts])
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def grade(quality: Column, toxic: Column) -> Column:
    """0: toxic, 1: poor, 2: good; null where a rating is missing."""
    return F.when(toxic == 1, 0).when((toxic == 0) & (quality == 0), 1).when((toxic == 0) & (quality == 1), 2)


def train_quality_model(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                        per_grade: int = 3000) -> OrdinalModel:
    """Fit on a sample of about ``per_grade`` rated documents of each grade.

    ``ratings`` has ``key`` and ``grade``. The sample is drawn by a hash of the
    key over all ratings before the texts are looked up, so the driver receives
    the feature slots of a bounded number of documents. Without ratings, every
    grade is equally likely for every text.
    """
    rated = ratings.select(F.col(key).alias("id"), F.col("grade").cast("int").alias("g")).where("id is not null and g is not null")
    sizes = dict(rated.groupBy("g").count().collect())
    if not sizes:
        return OrdinalModel([], np.zeros(0, np.int64))
    share = F.create_map(*(F.lit(x) for g, n in sizes.items() for x in (g, min(1.0, per_grade / n))))
    drawn = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("g")] * (1 << 20))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).astype(np.int32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["x", "g"])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("t")).join(F.broadcast(drawn), "id").select("t", "g")
    table = texts.mapInArrow(described, "x binary, g int").toArrow().sort_by([("g", "ascending"), ("x", "ascending")])
    return OrdinalModel([np.frombuffer(x, np.int32) for x in table["x"].to_pylist()], table["g"].to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, then ``expected_grade`` (0 to 2), ``p_not_toxic``
    (grade above 0) and ``p_good`` (grade 2).

    Whole texts are read; null reads as empty. One row in, one row out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(text).alias("t"))
    names = ["expected_grade", "p_not_toxic", "p_good"]

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(batch.column(len(keep)).to_pylist())
            columns = [tails.sum(1), tails[:, 0], tails[:, 1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], [*batch.schema.names[:-1], *names])

    schema = rows.drop("t").withColumns({n: F.lit(0.0) for n in names}).schema
    return rows.mapInArrow(graded, schema).toDF(*keep, *names)


def chance_of_good(docs: DataFrame, model: OrdinalModel, text: str = "text") -> Column:
    """The probability of the best grade, for filtering ``docs``; Python sees the texts alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.tails([t.as_py()])[0, -1] for t in texts], pa.float64())

    return good(text)


def read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``grade`` of the rated documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and tail probabilities of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_texts(docs, train_quality_model(docs, read_grades(spark, data_dir)), ["doc_id"])
