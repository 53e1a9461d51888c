"""Dense ranks and new keys without a single-task global window.

A ``row_number()`` over the whole table runs in one task, and
``monotonically_increasing_id`` depends on partitioning.  Instead, rows are
range-partitioned into buckets by their (unique) ordering key, numbered
inside each bucket, and shifted by the running total of the bucket sizes.
Only the bucket sizes -- one row per bucket -- are ever combined in one
place, and the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_dir

# Rows per bucket that one task numbers comfortably.
TARGET_BUCKET_ROWS = 2_000_000


def rank_by(df: DataFrame, key: str, rank_col: str = "rank", target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add ``rank_col``: 1 for the row with the smallest ``key``, 2 for the
    next, and so on.  ``key`` must be unique and not NULL.

    Rows are range-partitioned by ``key`` into buckets of about
    ``target_rows`` (the sampled bounds balance the buckets whatever the key
    distribution), numbered within each bucket, and shifted by the running
    total of the bucket sizes."""
    total = df.count()
    if total == 0:
        return df.withColumn(rank_col, F.lit(None).cast("bigint"))
    checkpoint_dir(df.sparkSession)
    buckets = max(1, -(-total // target_rows))
    # The checkpoint fixes each row's bucket for the jobs below.
    bucketed = (
        df.repartitionByRange(buckets, F.col(key)).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # The bucket table has at most ``buckets`` rows, so one window over it is cheap.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (
        bucketed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def next_keys(df: DataFrame, order_key: str, last_key: int, new_col: str) -> DataFrame:
    """Give each row a new key: ``last_key`` plus its rank by ``order_key``."""
    ranked = rank_by(df, order_key, "_rank")
    return ranked.withColumn(new_col, (F.lit(last_key) + F.col("_rank")).cast("bigint")).drop("_rank")


def max_key(df: DataFrame, key: str) -> int:
    """Highest key of a table, 0 for an empty one."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
