"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length one and put into inverted lists by their nearest
coarse centre; what remains is cut into parts, and each part is coded by the
nearest of 256 residuals. A vector looks into its own list and those whose border
is near. How near is measured on sampled vectors and made-up partners at exactly
the wanted cosine, so that the wanted share of the hardest links is found at any
number of lists. In a list, distances to the coded vectors come from a table of
distances to the code words. As the error of each code is stored, no coded vector
in reach is missed there; the survivors' cosines are then computed exactly.

Crowds of near copies get centres of their own. Vectors within half the linking
distance of a centre are its core: all of them are linked with each other, so they
are counted and never compared. Cores are lists of their own.

Lists are cut into blocks, so that a list that very many vectors share is worked
on by many tasks. A task returns counts and a spanning forest of the links in its
blocks, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnstile.llm.components import connected_components
from turnstile.llm.staging import stored

#: Vectors on which centres and codes are fitted, and parts of a vector that are coded.
FIT_VECTORS = 20_000
PARTS = 8
CODES = 256
#: Vectors among which crowds are looked for, and near vectors among them that make a crowd.
CROWD_VECTORS = 4096
CROWD = 16
#: Most vectors on which the distance to a list's border is measured.
_TRIALS = 4000
#: Vectors in a block, and in a list on average; a task compares two blocks.
BLOCK = 2048
#: Vectors whose distances to a block are computed at once.
_STRIPE = 256
_SLACK = 1e-6


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each row of ``y``."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre (ties: the first)."""
    return ((centres * centres).sum(1) - 2 * x @ centres.T).argmin(1)


def _fit(x: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Centres by k-means; fewer if there are fewer different rows."""
    x = np.unique(x, axis=0)
    centres = x[rng.permutation(len(x))[:count]]
    for _ in range(steps if len(x) > count else 0):
        own = np.concatenate([_nearest(x[i:i + 4096], centres) for i in range(0, len(x), 4096)])
        size = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = size > 0
        sums = np.add.reduceat(x[order], (np.cumsum(size) - size)[filled])
        centres[filled] = sums / size[filled, None]
    return centres


def _crowds(x: np.ndarray, reach: float) -> np.ndarray:
    """The middle of each set of at least ``CROWD`` vectors within ``reach`` of one of them, largest first."""
    near = np.concatenate([_squares(x[i:i + _STRIPE], x) <= reach * reach for i in range(0, len(x), _STRIPE)])
    count, middles = near.sum(1), []
    while count.max() >= CROWD:
        crowd = near[count.argmax()].copy()
        middles.append(x[crowd].mean(0))
        count -= near[:, crowd].sum(1)
        near[:, crowd] = False
    return np.array(middles).reshape(-1, x.shape[1])


class Quantiser(NamedTuple):
    """Coarse centres, and for each part of a vector the residuals that stand for others.

    Each centre has two lists: that of its number holds the vectors around it, and
    that of its number plus the number of centres holds its core.
    """

    centres: np.ndarray
    words: list[np.ndarray]
    reach: float
    #: Largest distance to the border of a list that is looked into.
    margin: float

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, cosine: float, recall: float) -> "Quantiser":
        rng = np.random.default_rng(7)
        x, reach = rng.permutation(x), _reach(cosine)
        crowds = _crowds(x[:CROWD_VECTORS], reach)
        trials, rest = np.split(x, [min(_TRIALS, len(x) // 4)])
        if len(crowds):
            rest = rest[_squares(rest, crowds).min(1) > reach * reach]
        centres = np.concatenate([crowds, _fit(rest, lists, rng)])
        left = x - centres[_nearest(x, centres)]
        words = [_fit(part, CODES, rng) for part in np.array_split(left, min(PARTS, x.shape[1]), axis=1)]
        # Beyond the linking distance, no border hides a link.
        fitted = cls(centres, words, reach, reach)
        return fitted._replace(margin=fitted._border(trials, cosine, recall)) if len(trials) else fitted

    def _border(self, x: np.ndarray, cosine: float, recall: float) -> float:
        """Distance to the border of a partner's list that this share of ``x`` stays within.

        Each partner lies at exactly ``cosine``, in the direction of another vector, as data vary in some directions more.
        """
        aside = np.roll(x, 1, axis=0)
        aside = aside - (aside * x).sum(1, keepdims=True) * x
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), _SLACK)
        partner = _nearest(cosine * x + np.sqrt(max(0.0, 1 - cosine * cosine)) * aside, self.centres)
        own = _nearest(x, self.centres)
        square = lambda to: ((x - self.centres[to]) ** 2).sum(1)
        apart = np.sqrt(((self.centres[own] - self.centres[partner]) ** 2).sum(1))
        return float(np.quantile((square(partner) - square(own)) / np.maximum(2 * apart, _SLACK), recall, method="higher"))

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.words), axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, distance to its centre, part codes, and the length of the coding error."""
        own = _nearest(x, self.centres)
        rest = x - self.centres[own]
        far = np.sqrt((rest * rest).sum(1))
        codes = np.stack([_nearest(part, words) for part, words in zip(self.parts(rest), self.words)], axis=1)
        error = sum(((part - words[code]) ** 2).sum(1) for part, words, code in zip(self.parts(rest), self.words, codes.T))
        return own + len(self.centres) * (far < self.reach / 2 - _SLACK), far, codes.astype(np.uint8), np.sqrt(error)

    def visited(self, x: np.ndarray, own: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Whether each of ``x`` looks into each list.

        It does not if the centre is further away than the linking distance and the
        list's radius, or if the border between that centre and the vector's own one is
        too far. Of two linked vectors, the one in the earlier list visits. None visits
        its own core.
        """
        far, home, lists = _squares(x, self.centres), own % len(self.centres), np.arange(len(radii))
        beyond = far - np.take_along_axis(far, home[:, None], 1)
        beside = beyond <= 2 * self.margin * np.sqrt(_squares(self.centres[home], self.centres)) + _SLACK
        near = np.tile(beside, 2) & (np.tile(np.sqrt(far), 2) <= self.reach + radii + _SLACK)
        return near & (lists >= own[:, None]) & ((lists != own[:, None]) | (lists < len(self.centres)))

    def distances(self, x: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each coded member of list ``own``, by table look-up."""
        total = np.zeros((len(codes), len(x)))
        for part, words, code in zip(self.parts(x - self.centres[own % len(self.centres)]), self.words, codes.T):
            total += _squares(words, part)[code]
        return np.sqrt(total).T


def _units(vectors: list[list[float] | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and these scaled to length one in double precision."""
    good = np.array([v is not None and len(v) == size and None not in v for v in vectors], bool)
    x = np.array([v for v, g in zip(vectors, good) if g], np.float64).reshape(-1, size)
    with np.errstate(all="ignore"):
        # Scaled by the largest component first, so that squares neither vanish nor overflow.
        x = x / np.abs(x).max(1, initial=0, keepdims=True)
        x = x / np.sqrt((x * x).sum(1, keepdims=True))
    finite = np.isfinite(x).all(1)
    good[good] = finite
    return good, x[finite]


def _reach(cosine: float) -> float:
    """Largest distance of two vectors of length one with at least this cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine)))


def _matrix(column: Iterable[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, size)


def _links(a: pd.DataFrame, b: pd.DataFrame, quantiser: Quantiser, cosine: float) -> pd.DataFrame:
    """Links between a block of a list's visitors and a block of its members.

    Two vectors of the same list visit each other; their link is counted where the
    smaller row number visits. Each row of the result is a vector with its number
    of links, and the smallest row number that it is joined with in these blocks.
    """
    size, own = quantiser.centres.shape[1], int(b["list"].iloc[0])
    x, y, i, j = _matrix(a["x"], size), _matrix(b["x"], size), a["row"].to_numpy(), b["row"].to_numpy()
    codes = np.frombuffer(b"".join(b["codes"]), np.uint8).reshape(len(b), -1)
    reach = quantiser.reach + b["error"].to_numpy() + _SLACK
    pairs = []
    for k in range(0, len(x), _STRIPE):
        near = quantiser.distances(x[k:k + _STRIPE], own, codes) <= reach
        left, right = np.flatnonzero(near.any(1)) + k, np.flatnonzero(near.any(0))
        linked = (x[left] @ y[right].T >= cosine) & ((a["own"].to_numpy()[left] != own)[:, None] | (i[left, None] < j[right]))
        at = np.nonzero(linked)
        pairs.append((left[at[0]], right[at[1]]))
    left, right = map(np.concatenate, zip(*pairs))
    rows, ends = np.unique(np.concatenate([i[left], j[right]]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left):]
    joined, before = np.arange(len(rows)), None
    while before is None or (joined != before).any():
        before = joined.copy()
        np.minimum.at(joined, left, before[right])
        np.minimum.at(joined, right, before[left])
    return pd.DataFrame({"row": rows, "links": np.bincount(ends, minlength=len(rows)), "joined": rows[joined] if len(rows) else rows})


def _found_links(rows: DataFrame, size: int, total: int, cosine: float, recall: float) -> DataFrame:
    """Rows ``row``, ``links``, ``joined`` (see ``_links``) of the ``total`` vectors that have ``size`` components."""
    spark, rows = rows.sparkSession, rows.where(F.size("v") == size)
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) * float(total) < FIT_VECTORS * float(1 << 30)).select("v").toArrow()
    _, x = _units(sample["v"].to_pylist(), size)
    quantiser = Quantiser.fit(x if len(x) else np.eye(1, size), -(-total // BLOCK), cosine, recall)
    shared = spark.sparkContext.broadcast(quantiser)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, x = _units(batch.column(1).to_pylist(), size)
            if len(x):
                own, far, codes, error = shared.value.encode(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in x], pa.binary()), pa.array(own.astype(np.int32)),
                     pa.array(far), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["row", "x", "own", "far", "codes", "error"])

    index = stored(rows.select("row", "v").mapInArrow(coded, "row long, x binary, own int, far double, codes binary, error double"), "vector-codes")
    members = index.groupBy(F.col("own").alias("list")).agg(F.count("*").alias("members"), F.max("far").alias("radius"), F.min("row").alias("first"))
    radii = np.full(2 * len(quantiser.centres), -np.inf)
    for row in members.collect():
        radii[row.list] = row.radius

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), _STRIPE):
                batch = whole.slice(k, _STRIPE)
                own = batch.column(2).to_numpy()
                near = shared.value.visited(_matrix(batch.column(1).to_pylist(), size), own, radii)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *near.sum(1)]), pa.int32()), pa.array(np.nonzero(near)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["row", "x", "own", "lists"])

    visitors = index.select("row", "x", "own").mapInArrow(visiting, "row long, x binary, own int, lists array<int>")
    # Blocks by hash: as many in each list as its members, and its visitors, need.
    blocks = lambda of: F.ceil(F.col(of) / BLOCK).cast("int")
    visits = visitors.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count("*").alias("visitors"))
    lists = F.broadcast(members.join(visits, "list").select("list", blocks("members").alias("mb"), blocks("visitors").alias("vb")))
    place = lambda of: F.pmod(F.xxhash64("row"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    asks = visitors.select("row", "x", "own", F.explode("lists").alias("list")).join(lists, "list").select("*", place("vb").alias("v"), every("mb").alias("m"))
    # Columns named anew, as the two sides of a cogroup may share none.
    held = index.select(*(F.col(c).alias(c) for c in index.columns), F.col("own").alias("list")).join(lists, "list").select("*", place("mb").alias("m"), every("vb").alias("v"))

    def compared(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"row": [], "links": [], "joined": []}, dtype="int64")
        return _links(a, b, shared.value, cosine)

    found = (asks.drop("mb", "vb").groupBy("list", "v", "m").cogroup(held.drop("mb", "vb").groupBy("list", "v", "m"))
             .applyInPandas(compared, "row long, links long, joined long"))
    cores = F.broadcast(members.where((F.col("list") >= len(quantiser.centres)) & (F.col("members") > 1)))
    alike = index.select("row", F.col("own").alias("list")).join(cores, "list").select("row", (F.col("members") - 1).alias("links"), F.col("first").alias("joined"))
    return stored(found.unionAll(alike), "vector-links")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding", recall: float = 0.99) -> DataFrame:
    """Links and groups among all vectors with a cosine of at least ``cosine``.

    Finds at least about the share ``recall`` of the links at exactly ``cosine``, and
    more of the closer ones; equal vectors are always linked. None is below ``cosine``.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``key`` reachable, its own included) and ``kept`` (whether it is
    that one). Vectors that are null, zero, or hold null or non-finite components
    link with nothing, and vectors of different lengths not with each other.
    Each row stands for itself, so repeated rows are linked with each other; null
    keys stay.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
                                 F.col(vector).cast("array<double>").alias("v")), "vectors")
    # One search for each length, as embeddings of different models have.
    sizes = rows.where("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy("size").collect()
    if not sizes:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.unionAll, (_found_links(rows, size, total, cosine, recall) for size, total in sizes))
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "row", "joined").withColumnRenamed("node", "row")
    whole = rows.select("row", "id").join(counts, "row", "left").join(groups, "row", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast(LongType()).alias("n_links"), F.coalesce("component", "row").alias("root"))
    whole = stored(whole, "vector-groups")
    smallest = stored(whole.groupBy("root").agg(F.min("id").alias("component_id")), "vector-group-firsts")
    return whole.join(smallest, "root").select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
