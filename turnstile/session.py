"""Session settings and the shared scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics (the Spark default), UTC so
# that dates never shift, and adaptive execution so joins and shuffle
# partition counts are re-planned from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Target bytes per task: input splits and post-shuffle partitions of this
# size sort and aggregate in executor memory without heavy spilling.
TASK_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, task_bytes: int = TASK_BYTES, min_partitions: int = 200,
               max_partitions: int = 40_000, max_map_tasks: int = 100_000) -> dict[str, str]:
    """Split and shuffle sizes for jobs over ``input_bytes`` of swipe rows.

    The first shuffle of every job (deduplication by swipe key) carries
    about as many bytes as the columns it reads, so the initial shuffle
    partition count is the input size over ``task_bytes``; adaptive
    execution then merges partitions that turn out small (after
    aggregations) and splits skewed ones. Map tasks times reduce
    partitions is the number of shuffle blocks, so both are capped: past
    the caps, input splits and partitions grow instead (sorts and
    aggregates spill to disk).
    """
    input_bytes = int(input_bytes)
    partitions = min(max_partitions, max(min_partitions, -(-input_bytes // task_bytes)))
    split_bytes = max(task_bytes, -(-input_bytes // max_map_tasks))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * task_bytes),
    }


def build_session(master: str | None = None, app_name: str = "turnstile",
                  extra_conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    With ``input_bytes`` (the size of the swipe rows to process) the split
    and shuffle sizes of ``scale_conf`` are added.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes) if input_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Stored bytes of swipe rows for each task. They are packed well: in a sort
# they take up about twenty times as many.
STORED_TASK_BYTES = 8 * 1024 * 1024
# Shuffled bytes up to which adaptive execution may merge partitions again.
MERGED_TASK_BYTES = 16 * 1024 * 1024


def sized_session(spark: SparkSession, stored_bytes: int, max_tasks: int = 40_000) -> SparkSession:
    """A session like ``spark`` with enough tasks for ``stored_bytes`` of swipe rows.

    With a fixed number of tasks each one's sorts would grow with the tables,
    and spill once they no longer fit in memory. Small partitions are merged only
    up to ``MERGED_TASK_BYTES``, for the same reason. Settings of ``spark`` that
    ask for as many tasks or more stay; if all do, it is returned itself.
    """
    tasks = min(max_tasks, -(-int(stored_bytes) // STORED_TASK_BYTES))
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
           "spark.sql.files.minPartitionNum": spark.conf.get("spark.sql.files.minPartitionNum", None) or spark.sparkContext.defaultParallelism,
           initial: spark.conf.get(initial, None)}
    raised = {key: str(tasks) for key, value in now.items() if value and int(value) < tasks}
    if not raised:
        return spark
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(merged)) > MERGED_TASK_BYTES:
        raised[merged] = str(MERGED_TASK_BYTES)
    sized = spark.newSession()
    for key, value in {**spark.conf.getAll, **raised}.items():
        if sized.conf.get(key, None) != value:
            sized.conf.set(key, value)
    return sized


def sized_job(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``job`` in a session sized for the swipe rows of its data folder."""

    @wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/swipe_rows.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return job(sized_session(spark, files.getContentSummary(path).getLength()), data_dir, *args, **options)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Every executor must see the same path, so a cluster has to name one; a
    session on a single machine that names neither stores under its table
    warehouse (``spark.sql.warehouse.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_turnstile_runs"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/turnstile/{label}-{uuid.uuid4().hex[:12]}"
