"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import cut


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node``, ``component``.

    Alternates two rewiring steps until nothing changes. The first points every
    neighbour of a node that is larger than it at the smallest node around; the
    second does the same among the smaller ones. What remains is a star around
    each component's smallest node. The number of passes grows with the
    logarithm of the largest component, each step is a minimum per node
    (pre-aggregated before its shuffle) and a join, and the state of every pass
    is checkpointed. Links with a null end and links of a node to itself are
    ignored; an empty table gives an empty result. A component's smallest node
    has no row unless it is needed: nodes without a row are their own component.
    """
    x, y = F.col(a), F.col(b)
    stars = cut(links.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct())
    seen = _state(stars)
    while seen[0]:
        ends = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        low = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = ends.where("v > u").join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        root = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        near = wide.join(root, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = cut(near.union(root).distinct())
        now = _state(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(stars: DataFrame) -> tuple:
    """A fingerprint of the link table: its size and the sum of its rows' hashes."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())
