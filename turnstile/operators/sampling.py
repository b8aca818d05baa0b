"""The first rows of each group, by a unique order column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the order-column buckets used to find each group's cut-off.
BUCKET_WIDTH = 1 << 16


def first_rows_per_group(df: DataFrame, group: str, order_col: str, n: int,
                         bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Rows with the ``n`` smallest ``order_col`` values of each ``group``.

    ``order_col`` must be unique within a group. Sorting a whole group in one
    task would not scale, so the cut-off is found on a histogram: rows are
    counted per (group, bucket of ``bucket_width`` order values) with
    map-side partial aggregation, running totals over the buckets give the
    buckets that start before the n-th row, and only rows of those buckets
    (at most ``n - 1 + bucket_width`` per group) are ranked exactly.
    """
    if n <= 0:
        return df.limit(0)
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .where(F.col("_before") < n).groupBy(F.col(group).alias("_group")).agg(F.max("_bucket").alias("_last")))
    # One row for each group; sent to all tasks, so that the rows stay where they are.
    candidates = with_bucket.join(F.broadcast(last), (F.col(group) == F.col("_group")) & (F.col("_bucket") <= F.col("_last")), "left_semi")
    rank = Window.partitionBy(group).orderBy(order_col)
    return (candidates.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") <= n).drop("_rank", "_bucket"))
