"""Benchmark items that occur inside training documents.

An item is short and a document may be very long, so their similarity says
little; what counts is containment: the share of the item's word shingles that
the document holds. Items are partitioned by size. Each item is looked up by its
smallest shingle hashes (its MinHash sketch), and the sketch of a size class is
just deep enough that no document which holds the wanted share can miss all of
it. Documents that hit a sketch are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.staging import small_side

#: Most values (rows, or what their arrays hold) of a join side that is broadcast; beyond it the join shuffles.
BROADCAST_VALUES = 500_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, size: int, of) -> Column:
    """``of`` applied to each run of ``size`` words; empty for fewer words."""
    every = F.transform(words, lambda word, i: of(word, *(F.get(words, i + k) for k in range(1, size))))
    return F.slice(every, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def _every_shingle(words: Column, lengths: list[int], of) -> Column:
    """The shingles of each of these lengths."""
    return F.concat(*(_shingles(words, n, of) for n in lengths))


def _own_shingles(words: Column, lengths: list[int], of) -> Column:
    """The shingles of an item: of the greatest length, or its whole word sequence if that is shorter."""
    return F.coalesce(*(F.when(F.size(words) >= n, _shingles(words, n, of)) for n in sorted(lengths, reverse=True)), F.array())


def _sketches(items: DataFrame, lengths: list[int], share: float) -> DataFrame:
    """``h``, ``item``: the smallest shingle hashes of each item, as many as its size class needs.

    With at least ``share`` of n shingles held, at most (1 - share) x n are
    missing, so one more than that always contains a hit. A class holds the
    sizes up to a power of two and uses the depth of its largest.
    """
    hashes = F.array_sort(F.array_distinct(_own_shingles(F.col("words"), lengths, F.xxhash64)))
    sized = items.select("item", hashes.alias("hashes")).where("size(hashes) > 0")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    depth = F.floor(F.round(largest * (1 - share), 6)).cast("int") + 1
    return sized.select("item", F.explode(F.slice("hashes", 1, depth)).alias("h"))


def find_contamination(docs: DataFrame, items: DataFrame, words_per_shingle: int = 5, share: float = 0.8,
                       key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document and item of which it holds at least ``share`` of the distinct word shingles.

    Returns ``key``, ``item_key``, ``item_shingles``, ``shared`` and
    ``containment``. Case, punctuation and line breaks don't matter. An item of
    fewer than ``words_per_shingle`` words is one shingle, so a document matches if
    it holds these words in a row. Null texts and texts without words match
    nothing. Rows with the same keys give one row, that of the best match; null
    keys are treated as one key.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("t")).where("t is not null").select("item", _words(F.col("t")).alias("words"))
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("t"))
    lengths = [row.n for row in items.select(F.least(F.size("words"), F.lit(words_per_shingle)).alias("n")).where("n > 0").distinct().collect()] or [words_per_shingle]
    hashed = docs.select("doc", _words(F.col("t")).alias("words")).select("doc", F.explode(_every_shingle(F.col("words"), lengths, F.xxhash64)).alias("h"))
    hits = hashed.join(small_side(_sketches(items, lengths, share), BROADCAST_VALUES), "h")
    asked = small_side(hits.groupBy("doc").agg(F.collect_set(F.struct("item")).alias("items")).withColumnRenamed("doc", "d"), BROADCAST_VALUES, F.size("items"))
    joined = lambda *words: F.concat_ws(" ", *words)
    suspects = (docs.join(asked, F.col("doc").eqNullSafe(F.col("d"))).select("doc", "items", _words(F.col("t")).alias("words"))
                .select("doc", F.explode("items").alias("i"), F.array_distinct(_every_shingle(F.col("words"), lengths, joined)).alias("held"))
                .select("doc", F.col("i.item").alias("i"), "held"))
    wanted = small_side(items.select("item", F.array_distinct(_own_shingles(F.col("words"), lengths, joined)).alias("own")).where("size(own) > 0"), BROADCAST_VALUES, F.size("own"))
    exact = suspects.join(wanted, F.col("i").eqNullSafe(F.col("item"))).select(
        "doc", "item", F.size("own").alias("item_shingles"), F.size(F.array_intersect("own", "held")).alias("shared"))
    best = exact.withColumn("containment", F.col("shared") / F.col("item_shingles")).where(F.col("containment") >= share)
    best = best.groupBy("doc", "item").agg(F.max(F.struct("containment", "shared", "item_shingles")).alias("b"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item_key), "b.item_shingles", "b.shared", "b.containment")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: five-word shingles, four fifths of them or more."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
