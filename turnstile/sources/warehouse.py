"""Where the stored tables live and how they are replaced.

A warehouse is a folder with one sub-folder per tier (``full`` or
``mini``) and one Parquet table per name inside it. Tables keyed by year
are partitioned by that year, so a reload replaces only its own years.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Warehouse:
    """Stored tables of one tier under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tier: str = "full"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tier = tier

    def with_tier(self, tier: str) -> "Warehouse":
        return Warehouse(self.spark, self.root, tier)

    def path(self, table: str) -> str:
        return f"{self.root}/{self.tier}/{table}"

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The stored table. A partitioned table may hold no file; it then needs its ``schema``."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return self._path_exists(self.path(table))

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the whole table, replacing what was there."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, partition_col: str,
                           values: Iterable[int] | None = None) -> None:
        """Replace whole partitions of ``table``; every other partition is untouched.

        Partitions present in ``df`` are overwritten (dynamic partition
        overwrite) once all of ``df`` is written, so readers find the old rows until then. A
        value listed in ``values`` with no rows in ``df`` is emptied afterwards,
        so a reloaded year never keeps old rows.
        """
        if not self.exists(table):
            self.replace(df, table, [partition_col])
            return
        parts = [f"{self.path(table)}/{partition_col}={value}" for value in values or ()]
        before = {part: self._file_names(part) for part in parts}
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.path(table)))
        empty = df.drop(partition_col).limit(0)
        for part in parts:
            # Every write gives its files new names.
            if before[part] and self._file_names(part) == before[part]:
                empty.write.mode("overwrite").parquet(part)

    @contextmanager
    def staged(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        """``df`` computed once into a fresh staging folder, for the length of a ``with`` block.

        Used for results that several writes need, and before a table is
        overwritten with data computed from itself, which Spark refuses to
        read and overwrite in one job. The folder is removed at the end, so
        nothing that reads it may leave the block.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            folder, files = self._file_system(path)
            files.delete(folder, True)

    def _path_exists(self, p: str) -> bool:
        path, files = self._file_system(p)
        return files.exists(path)

    def _file_names(self, folder: str) -> set[str]:
        path, files = self._file_system(folder)
        return {f.getPath().getName() for f in files.listStatus(path)} if files.exists(path) else set()

    def _file_system(self, p: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
