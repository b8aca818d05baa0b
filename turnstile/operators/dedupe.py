"""Keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: Sequence[str], order_col: str = "line_no",
                prefer: Column | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_col``.

    With ``prefer`` (a boolean column), only rows where it holds can be
    kept: they rank first, and a key none of whose rows qualify yields no
    row. Null key parts group together, as in GROUP BY. Written as
    ``row_number() = 1`` so the optimizer adds a partial per-key limit before
    the shuffle (WindowGroupLimit): re-sent copies, even of a very hot key,
    are collapsed map-side and only one row per key and map task moves.
    """
    order = [F.col(order_col).desc()]
    if prefer is not None:
        order = [F.coalesce(prefer, F.lit(False)).desc()] + order
    w = Window.partitionBy(*key).orderBy(*order)
    keep = F.col("_latest") == 1
    if prefer is not None:
        keep = keep & F.coalesce(prefer, F.lit(False))
    return df.withColumn("_latest", F.row_number().over(w)).where(keep).drop("_latest")
