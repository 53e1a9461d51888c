"""The previous row of the same key, without one task per key.

``lag`` over a window partitioned by key puts each key's rows in one task.
Where rows carry unique numbers, a chunk of consecutive numbers bounds the rows
of a key in it.  So ``with_previous`` takes ``lag`` within each key and chunk, and
gives each chunk's first row the last value of the key's chunk before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive numbers in a chunk: the most rows of one key that a task orders.
CHUNK_ROWS = 1_000_000


def with_previous(
    df: DataFrame, keys: list[str], number: str, value: str, out: str, first_flag: str, chunk_rows: int | None = None
) -> DataFrame:
    """Add ``out``, the ``value`` of the key's row with the next lower
    ``number`` (NULL for the first row, or when that value is NULL), and
    ``first_flag``, true on each key's first row.  ``number`` is a whole number
    that no two rows of a key share."""
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(number)
    local = df.withColumn("_chunk", F.floor(F.col(number) / (chunk_rows or CHUNK_ROWS))).select(
        "*",
        F.lag(value).over(in_chunk).alias(out),
        F.lag(F.lit(True)).over(in_chunk).isNull().alias(first_flag),
        F.lead(F.lit(True)).over(in_chunk).isNull().alias("_ends"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry = local.filter("_ends").select(
        *keys, "_chunk", F.lag(value).over(by_chunk).alias("_carry"), F.lag("_chunk").over(by_chunk).isNull().alias("_starts")
    )
    return (
        local.join(carry, [*keys, "_chunk"])
        .withColumn(out, F.when(F.col(first_flag), F.col("_carry")).otherwise(F.col(out)))
        .withColumn(first_flag, F.col(first_flag) & F.col("_starts"))
        .drop("_chunk", "_ends", "_carry", "_starts")
    )
