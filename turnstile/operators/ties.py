"""Keeping every row tied at the minimum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_min_ties(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the smallest ``value`` (per ``by`` group).

    Every tie is returned. With ``by`` the minimum is a window over each
    group; without it the one-row minimum is joined back on the value itself,
    so the input is never gathered into one task.
    """
    if by:
        w = Window.partitionBy(*by)
        return (df.withColumn("_min", F.min(value).over(w))
                .where(F.col(value) == F.col("_min")).drop("_min"))
    smallest = df.agg(F.min(value).alias("_min"))
    # One row by construction, so broadcasting it is always safe.
    return df.join(F.broadcast(smallest), F.col(value) == F.col("_min"), "inner").drop("_min")
