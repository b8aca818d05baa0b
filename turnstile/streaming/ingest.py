"""Streaming ingest of swipe rows: stored swipes, quarantine and daily counts.

Rows arrive in any order and batching. Each micro-batch is judged with the
batch rules; its good rows (with their line number) and refused rows are
appended to logs partitioned by batch id. Writing a batch replaces only its
own partition (dynamic partition overwrite), so a batch replayed after a
restart leaves the logs exactly as one run would: no row is lost or applied
twice. The progress itself is kept in the stream's checkpoint.

* The log holds every good row, re-sent copies included. The swipes table is
  the log with the latest line per swipe key, so a
  later line replaces a stored swipe and an earlier one arriving late does
  not, whatever the arrival order.
* The daily counts are kept current incrementally: for the swipe keys of a
  batch, the previous winners (from earlier batches) and the new winners are
  compared, and +1/-1 deltas per (day, attraction) are added to the
  previous counts. A replacement that moves a swipe to another day or
  attraction moves its count; a late row updates a past day.
* The swipe log is partitioned by swipe month as well as batch, so finding
  the previous winners of a batch's keys reads only the months the batch
  touches, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import schemas
from turnstile.operators.dedupe import keep_latest
from turnstile.operators.validation import is_good, judge_rows, refused_rows, swipe_columns


_EPOCH = T.StructField("epoch", T.LongType())
_MONTH = T.StructField("swipe_month", T.IntegerType())
# Stored logs, read with fixed schemas (a log may hold no batch yet).
SWIPE_LOG = T.StructType([T.StructField("line_no", T.LongType()), *schemas.SWIPES.fields,
                          _MONTH, _EPOCH])
REJECTED_LOG = T.StructType([*schemas.REJECTED_ROWS.fields, _EPOCH])
COUNTS_LOG = T.StructType([T.StructField("swipe_date", T.DateType()),
                           T.StructField("poi_name", T.StringType()),
                           T.StructField("access_count", T.LongType()), _EPOCH])

# Arrived files that one micro-batch takes at most.
MAX_FILES_PER_TRIGGER = 200


class SwipeStreamStore:
    """The stored state of a swipe stream under ``root``."""

    def __init__(self, root: str, keep_counts: bool = True):
        self.root = root.rstrip("/")
        self.keep_counts = keep_counts

    @property
    def swipe_log(self) -> str:
        return f"{self.root}/swipe_log"

    @property
    def rejected_log(self) -> str:
        return f"{self.root}/rejected_log"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/daily_poi_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    # --- writing ---------------------------------------------------------

    @staticmethod
    def _write_epoch(df: DataFrame, path: str, epoch_id: int, by: tuple[str, ...] = ()) -> None:
        (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by, "epoch").parquet(path))

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch (``foreachBatch`` callback); idempotent per epoch."""
        judged = judge_rows(batch)
        first = not _exists(batch.sparkSession, self.swipe_log)
        # Few files per month and batch: rows are regrouped by month before
        # they are written, and a month with many rows is split over tasks.
        good = judged.where(is_good()).select("line_no", *schemas.SWIPE_COLUMNS, swipe_month())
        self._write_epoch(good.hint("rebalance", "swipe_month"), self.swipe_log, epoch_id, ("swipe_month",))
        self._write_epoch(refused_rows(judged), self.rejected_log, epoch_id)
        if self.keep_counts:
            self._update_counts(batch.sparkSession, epoch_id, first)

    def _previous_log(self, spark: SparkSession, epoch_id: int,
                      months: Column) -> DataFrame | None:
        """Log rows of earlier batches in the swipe months ``months`` (an array).

        The month test is a partition filter; with ``months`` a scalar
        subquery it is evaluated when the scan runs, so only the touched
        months' files are read.
        """
        if not _exists(spark, self.swipe_log):
            return None
        log = spark.read.schema(SWIPE_LOG).parquet(self.swipe_log)
        return log.where((F.col("epoch") < F.lit(int(epoch_id)))
                         & F.array_contains(months, F.col("swipe_month"))).drop("swipe_month")

    def _previous_counts(self, spark: SparkSession, epoch_id: int) -> DataFrame | None:
        if not _exists(spark, self.counts_path):
            return None
        counts = spark.read.schema(COUNTS_LOG).parquet(self.counts_path)
        last = counts.where(F.col("epoch") < F.lit(int(epoch_id))).agg(F.max("epoch"))
        return counts.where(F.col("epoch") == last.scalar()).drop("epoch")

    def _update_counts(self, spark: SparkSession, epoch_id: int, first: bool) -> None:
        """Add what the batch changed to the counts; its rows are read back from the log.

        With ``first`` no batch was logged before it.
        """
        key = schemas.SWIPE_KEY
        counted = ["line_no", *key, "poi_name"]
        log = spark.read.schema(SWIPE_LOG).parquet(self.swipe_log).where(F.col("epoch") == F.lit(int(epoch_id)))
        good = log.select(*counted)
        # The distinct swipe months of the batch (one value per calendar
        # month at most), as a scalar subquery that selects the log partitions.
        months = log.agg(F.collect_set("swipe_month")).scalar()
        previous = None if first else self._previous_log(spark, epoch_id, months)
        if previous is not None:
            touched = good.select(*key).distinct()
            cond = None
            for c in key:
                part = previous[c].eqNullSafe(touched[c])
                cond = part if cond is None else cond & part
            old_winners = keep_latest(previous.join(touched, cond, "left_semi").select(*counted),
                                      key, "line_no")
            new_winners = keep_latest(old_winners.unionByName(good), key, "line_no")
            delta = (new_winners.select("swipe_date", "poi_name", F.lit(1).alias("d"))
                     .unionByName(old_winners.select("swipe_date", "poi_name",
                                                     F.lit(-1).alias("d"))))
        else:
            delta = keep_latest(good, key, "line_no").select("swipe_date", "poi_name", F.lit(1).alias("d"))
        delta = delta.groupBy("swipe_date", "poi_name").agg(F.sum("d").alias("d"))
        prior = self._previous_counts(spark, epoch_id)
        if prior is not None:
            # A grouping, unlike a join, takes null names as one attraction.
            merged = (prior.unionByName(delta.withColumnRenamed("d", "access_count"))
                      .groupBy("swipe_date", "poi_name").agg(F.sum("access_count").alias("access_count")))
        else:
            merged = delta.select("swipe_date", "poi_name", F.col("d").alias("access_count"))
        merged = merged.where(F.col("access_count") != 0) \
            .select("swipe_date", "poi_name", F.col("access_count").cast("bigint"))
        self._write_epoch(merged, self.counts_path, epoch_id)

    # --- reading ---------------------------------------------------------

    def swipes(self, spark: SparkSession) -> DataFrame:
        """The current swipes table: latest line per swipe key over all batches."""
        log = spark.read.schema(SWIPE_LOG).parquet(self.swipe_log).drop("epoch", "swipe_month")
        return swipe_columns(keep_latest(log, schemas.SWIPE_KEY, "line_no"))

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The current quarantine."""
        return spark.read.schema(REJECTED_LOG).parquet(self.rejected_log).select(
            "line_no", F.col("file_year").cast("int").alias("file_year"), "reason")

    def daily_poi_counts(self, spark: SparkSession) -> DataFrame:
        """The counts after the last committed batch."""
        counts = spark.read.schema(COUNTS_LOG).parquet(self.counts_path)
        last = counts.agg(F.max("epoch"))
        return counts.where(F.col("epoch") == last.scalar()).select(
            "swipe_date", "poi_name", "access_count")


def swipe_month() -> Column:
    """Month of the swipe as ``yyyymm`` (the swipe log's partition)."""
    return (F.year("swipe_date") * 100 + F.month("swipe_date")).cast("int").alias("swipe_month")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def run_swipe_stream(spark: SparkSession, source: str, store: SwipeStreamStore,
                     max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> None:
    """Process every swipe-row file now available under ``source``, then stop.

    Restarting with the same store resumes from its checkpoint: files
    already committed are skipped, and a batch that was interrupted is
    replayed with the same files.
    """
    reader = spark.readStream.schema(schemas.SWIPE_ROWS).option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (reader.parquet(source).writeStream
             .foreachBatch(store.process_batch)
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
