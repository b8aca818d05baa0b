"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Within each group, runs of eight digests are hashed together, level by
level, until one is left; the groups' digests are then hashed up to the root in the same way.
A proof lists the digests beside a leaf's path to the root. Whoever has the root can then
check a single row without the others.

Proofs come from pointer jumping. Each node above the leaves first knows its parent and the
digests beside it. Then every node takes over what its ancestor knows, which doubles
the distance it sees, until all see the root. The leaves of a run share their parent's part of the proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import cut, stored

#: Digests that are hashed together.
RUN = 8
#: Ancestors are broadcast up to this many; each holds a path of at most a few KB.
BROADCAST_NODES = 2000
_PATH = "array<struct<before:string,after:string>>"
_NODE = ["tree", "level", "place"]


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the byte count, a colon and the value as text."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _beside(kids: Column, at: Column) -> Column:
    """The digests before and after the one at place ``at`` (from 0) of a run."""
    return F.struct(F.array_join(F.slice(kids, 1, at), "").alias("before"), F.array_join(F.slice(kids, at + 2, RUN), "").alias("after"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with ``place``, their rank within the group by key and digest; no group is sorted in one task."""
    order = ["group", "key", "leaf"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "leaves-in-order")
    # Ids grow by one within a partition, whose number is in the upper bits.
    ranged = ranged.withColumns({"part": F.shiftright("at", 33), "own": F.struct("group")})
    parts = ranged.groupBy("own", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("own").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut(parts.select("own", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return ranged.join(parts, ["own", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("own", "part", "at", "shift")


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of each level, and the last digest of each tree.

    ``nodes`` has ``tree``, ``n`` (nodes of the tree's level), ``place`` and ``digest``; ``most`` is the greatest ``n``.
    A run has its parent's place, its children's digests and its own.
    """
    levels, tops, level = [], [nodes.where("n = 1").select("tree", F.lit(0).alias("level"), "digest")], 0
    while most > 1:
        most, level = -(-most // RUN), level + 1
        kids = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = nodes.where("n > 1").groupBy("tree", F.ceil(F.col("n") / RUN).alias("n"), F.floor(F.col("place") / RUN).alias("place")).agg(kids.alias("kids"))
        nodes = cut(runs.withColumn("digest", F.sha2(F.array_join("kids", ""), 256)))
        levels.append(nodes)
        tops.append(nodes.where("n = 1").select("tree", F.lit(level).alias("level"), "digest"))
    return levels, cut(reduce(DataFrame.union, tops))


def _links(runs: DataFrame, level: int) -> DataFrame:
    """From each child of the runs to its parent, with the digests beside it."""
    kids = runs.select("tree", F.col("place").alias("above"), "kids", F.posexplode("kids").alias("at", "digest"))
    return kids.select("tree", F.lit(level).alias("level"), (F.col("above") * RUN + F.col("at")).alias("place"),
                       F.struct("tree", F.lit(level + 1).alias("level"), F.col("above").alias("place")).alias("up"),
                       F.array(_beside(F.col("kids"), F.col("at"))).alias("path"))


def _to_the_root(links: DataFrame, depth: int) -> DataFrame:
    """Every node's whole path: each round doubles the distance to the ancestor it knows."""
    seen, known = 1, cut(links)
    while seen < depth:
        # Where many nodes share an ancestor, the ancestors are few.
        ancestors = known.join(known.select("up.*").distinct(), _NODE, "left_semi").select(
            F.struct(*_NODE).alias("up"), F.col("up").alias("next_up"), F.col("path").alias("next_path"))
        ancestors = cut(ancestors)
        if ancestors.count() <= BROADCAST_NODES:
            ancestors = F.broadcast(ancestors)
        known = cut(known.join(ancestors, "up", "left").select(
            *_NODE, F.col("next_up").alias("up"), F.concat("path", F.coalesce("next_path", F.array().cast(_PATH))).alias("path")))
        seen *= 2
    return known.select(*_NODE, "path")


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot`` (the group's digest), ``root`` and ``path`` (the proof) to every leaf.

    ``leaves`` has ``group``, ``key``, ``leaf`` and any others. Leaves ascend by key, null first, then by
    digest, so repeated and null keys have a place too; groups ascend likewise. A null group is a group.
    A group's only leaf is its subroot, and a single subroot is the root. An empty table gives an empty one.
    """
    placed = _placed(leaves)
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    # One row for each group.
    groups = cut(sizes.select(F.struct("group").alias("own"), "n", (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("tree")))
    count, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    few = F.broadcast if count <= BROADCAST_NODES else lambda rows: rows
    placed = stored(placed.withColumn("own", F.struct("group")).join(few(groups), "own").drop("own"), "placed-leaves")
    levels, subroots = _climb(placed.select("tree", "n", "place", F.col("leaf").alias("digest")), most)
    # The groups' digests are the leaves of one more tree.
    top = F.lit(-1).cast("long")
    uppers, root = _climb(subroots.select(top.alias("tree"), F.lit(count).alias("n"), F.col("tree").alias("place"), "digest"), count)
    root = root.select(F.col("digest").alias("root"))
    links = [_links(runs, level) for level, runs in enumerate(levels) if level] + [_links(runs, level) for level, runs in enumerate(uppers) if level]
    if uppers:
        # A group's last node goes on as a leaf of the upper tree.
        over = _links(uppers[0], 0).select(F.col("place").alias("t"), "up", "path").join(subroots.select(F.col("tree").alias("t"), "level"), "t")
        links.append(over.select(F.col("t").alias("tree"), "level", F.lit(0).cast("long").alias("place"), "up", "path"))
    nothing = F.array().cast(_PATH)
    # Leaves of a run travel together, and meet the path of their parent; a group's only leaf has its own.
    others = [c for c in placed.columns if c not in ("tree", "n", "place")]
    runs = placed.groupBy("tree", F.when(F.col("n") > 1, 1).otherwise(0).alias("level"), F.floor(F.col("place") / RUN).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), F.struct(*others).alias("row")))).alias("kids"))
    paths = _to_the_root(reduce(DataFrame.union, links), len(levels) + len(uppers)) if links else None
    runs = runs.join(paths, _NODE, "left") if links else runs.withColumn("path", nothing)
    runs = runs.join(few(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    rows = runs.select("level", "path", "subroot", "kids", F.posexplode("kids").alias("at", "kid"))
    own = F.when(F.col("level") == 1, F.array(_beside(F.col("kids")["row"]["leaf"], F.col("at")))).otherwise(nothing)
    return rows.select("kid.row.*", "subroot", root.scalar().alias("root"), F.concat(own, F.coalesce("path", nothing)).alias("path"))
