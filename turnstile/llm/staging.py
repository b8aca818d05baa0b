"""Materialised intermediate results, in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import checkpoint_root, new_run_folder


def _shared_folder(spark: SparkSession) -> None:
    """Name a checkpoint folder where the session has none (a single-machine run)."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into a reliable checkpoint that survives lost executors."""
    _shared_folder(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    For results too large for ``cut``: the files are compressed, and later
    reads take only the columns they need.
    """
    _shared_folder(df.sparkSession)
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int, each: Column | None = None) -> DataFrame:
    """``df`` computed once, marked for broadcast only if it holds at most ``most`` values.

    A row counts as one value, or as many as ``each`` says if it holds an array. Beyond
    the bound the join that uses it shuffles both sides instead.
    """
    df = cut(df)
    total = df.agg(F.sum(F.lit(1) if each is None else each)).first()[0] or 0
    return F.broadcast(df) if total <= most else df
