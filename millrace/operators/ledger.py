"""Ordered stock balances with rounding after every movement.

Each movement sets ``balance = round_half_away(balance + delta)``.  Because
the balance is a whole number, the rounding only depends on the order of the
movements when ``delta`` ends in exactly .5 (a *tie*): the result rounds up
when ``balance + delta`` is positive and down when it is negative.  Summing
first, or rounding each delta alone, gives wrong balances.

An item may have any share of the movements, so its history is cut into chunks
that tasks work on at the same time, before any balance is known:

1. A higher balance at the start of a chunk stays the higher one throughout.
   So each tie has one starting balance from which on it rounds up.  A pass over
   the chunk finds it for every tie.
2. Per item, a pass over its chunks carries the balance from one to the next.
   It sees one row per chunk, and one more for each starting balance at which
   the chunk's result changes, if earlier ties leave it open whether the balance
   lies above.
3. With the balance at the start of each chunk known, running sums give the
   balance after every movement.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import cut_lineage

# Most movements in a chunk.
CHUNK_ROWS = 10_000


def ship_task_code() -> None:
    """Send this package's functions to Python workers by value, so that
    executors run the fold without having the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def _key_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions at which a new item starts (rows are sorted by item)."""
    change = np.zeros(len(pdf), dtype=bool)
    change[:1] = True
    for k in keys:
        values = pdf[k].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def rising_from(cents: list[int]) -> tuple[list[int], list[int | None]]:
    """For consecutive movements of an item: each one's whole change, ties taken
    to round down, and for ties the least starting balance with which they
    round up."""
    wholes: list[int] = []
    rises: list[int | None] = []
    known: list[int] = []
    below = 0
    for c in cents:
        whole, start = (c + 50) // 100, None
        if c % 100 == 50:
            whole -= 1
            # The starting balance and the ties risen so far must reach this.
            least = -whole - below
            risen = bisect_right(range(len(known)), least, key=lambda i: known[i] + i)
            start = max(least - risen, known[risen - 1]) if risen else least
            insort(known, start)
        below += whole
        wholes.append(whole)
        rises.append(start)
    return wholes, rises


def _describe_movements(keys: list[str], chunk_rows: int):
    """``mapInPandas`` function over movements sorted by item and order."""

    def describe(batches):
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, len(batch), chunk_rows):
                pdf = batch.iloc[first : first + chunk_rows]
                cents = pdf["_cents"].tolist()
                bounds = [*_key_starts(pdf, keys).tolist(), len(pdf)]
                wholes: list[int] = []
                rises: list[int | None] = []
                for start, stop in zip(bounds, bounds[1:]):
                    found = rising_from(cents[start:stop])
                    wholes += found[0]
                    rises += found[1]
                yield pdf.drop(columns="_cents").assign(
                    _chunk=chunk, _place=np.arange(len(pdf)), _whole=wholes, _rises=pd.array(rises, dtype="Int64")
                )
                chunk += 1

    return describe


def _carry_balances(keys: list[str]):
    """``mapInPandas`` function over the chunks' results, sorted by item and
    chunk: the balance before and after each chunk."""

    def carry(batches):
        item = chunk = None
        before = after = 0
        for pdf in batches:
            done = []
            columns = (pdf[c].tolist() for c in ("_chunk", "_low", "_whole", "_from", "_ties"))
            for key, (at, low, whole, start, ties) in zip(zip(*(pdf[k].tolist() for k in keys)), zip(*columns)):
                if key != item or at != chunk:
                    if item is not None:
                        done.append((*item, chunk, before, after))
                    # An item's first chunk starts from its opening balance.
                    before = after if key == item else low
                    item, chunk, after = key, at, before
                after += whole + (ties if start <= before else 0)
            yield pd.DataFrame(done, columns=[*keys, "_chunk", "_before", "_after"])
        if item is not None:
            yield pd.DataFrame([(*item, chunk, before, after)], columns=[*keys, "_chunk", "_before", "_after"])

    return carry


def fold_balances(
    movements: DataFrame,
    openings: DataFrame,
    keys: list[str],
    order: list[str],
    chunk_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``movements`` to ``openings`` in ``order`` within each item.

    ``movements`` has the ``keys`` columns, the ``order`` columns (which
    order an item's movements totally) and ``delta``.  ``openings`` has the
    ``keys`` columns and ``opening`` (an integer balance).  Returns the
    movements with ``balance_after`` and the final ``balance`` of every
    item of ``openings``, both bigint, since a busy item's balance may outgrow
    an int.  Items without an opening start from 0.
    """
    ship_task_code()
    # Sorting by range reads its input twice, so the joins behind it run first.
    moves = cut_lineage(movements.withColumn("_cents", (F.col("delta") * 100).cast("bigint")))
    fields = [f for f in moves.schema.fields if f.name != "_cents"]
    described = T.StructType([*fields, *(T.StructField(c, T.LongType()) for c in ("_chunk", "_place", "_whole", "_rises"))])
    # Written once: chunks must stay as they are for all that follows.
    rows = cut_lineage(
        moves.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(_describe_movements(keys, chunk_rows or CHUNK_ROWS), described)
    )
    sums = rows.groupBy(*keys, "_chunk").agg(F.sum("_whole").alias("_sum"), F.count("_rises").alias("_ties"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # The balance before a chunk if all earlier ties round down, or up.
    limits = (
        sums.join(openings, keys, "left")
        .withColumn("_low", F.coalesce("opening", F.lit(0)) + F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .select(*keys, "_chunk", "_low", (F.col("_low") + F.coalesce(F.sum("_ties").over(earlier), F.lit(0))).alias("_high"))
    )
    # Ties that round up with every possible balance count from the lowest,
    # those that never do from beyond the highest.
    start = F.least(F.greatest(F.coalesce("_rises", "_low"), "_low"), F.col("_high") + 1)
    results = (
        rows.join(limits, [*keys, "_chunk"])
        .groupBy(*keys, "_chunk", "_low", start.alias("_from"))
        .agg(F.sum("_whole").alias("_whole"), F.count("_rises").alias("_ties"))
    )
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = T.StructType(
        [rows.schema[k] for k in keys] + [T.StructField(c, T.LongType()) for c in ("_chunk", "_before", "_after")]
    )
    chunks = cut_lineage(
        results.repartition(parts, *keys).sortWithinPartitions(*keys, "_chunk").mapInPandas(_carry_balances(keys), carried)
    )
    upto = Window.partitionBy(*keys, "_chunk").orderBy("_place")
    change = F.col("_whole") + F.coalesce((F.col("_rises") <= F.col("_before")).cast("int"), F.lit(0))
    result = rows.join(chunks, [*keys, "_chunk"]).select(
        *movements.columns, (F.col("_before") + F.sum(change).over(upto)).alias("balance_after")
    )
    closing = chunks.groupBy(*keys).agg(F.max_by("_after", "_chunk").alias("_close"))
    balances = openings.join(closing, keys, "left").select(
        *keys, F.coalesce("_close", F.col("opening").cast("bigint")).alias("balance")
    )
    return result, balances
