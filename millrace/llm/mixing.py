"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source has a token budget. Budgets above a source's size are met by
complete passes over it first; the rest is a weighted sample without
replacement: each document draws an exponential key scaled by its quality
weight, the source is read in key order, and documents are taken until the
running sum of their sizes reaches the budget.

The running sum is taken in two steps, over buckets of keys and then within a
bucket, so that a source may hold any share of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Most passes over one source.
MOST_EPOCHS = 3
# Buckets of keys in each source. One task sums one bucket at a time.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of the characters that are
    letters or white space."""
    others = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(others / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def cycling_shares(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("share", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def fill_targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target``: each source's part of the sum of all sizes by ``share``,
    at most ``most_epochs`` times its own ``source_size``.

    What a source cannot take goes to the others by share. With sources in
    the order in which they fill up, the budgets are ``level * share``, where
    the level is what remains once the full ones are paid. Paying a source
    that fills up raises the level and paying another one lowers it, so the
    highest level is the right one.
    """
    limit = F.col("source_size") * F.lit(float(most_epochs))
    filling = Window.orderBy((limit / F.col("share")).asc(), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    paid, spent = F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.coalesce(F.sum("share").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - paid) / (F.sum("share").over(everything) - spent)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(F.max("_level").over(everything) * F.col("share"), limit))
        .drop("_level")
    )


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: Callable[[DataFrame], DataFrame] = cycling_shares,
    seed: int = 1,
) -> DataFrame:
    """One row per row of ``df``: ``key``, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``taken``, the words the mix takes from it
    with repeats counted.

    ``shares`` adds a positive ``share`` to a table with one row per source.
    The document that crosses the budget is taken in part, so that each source
    meets its target to the word. The same rows and seed give the same mix.
    Null sources form a source; null and empty texts have size 0 and are never
    taken; repeated rows count each on their own.
    """
    id_text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    # Uniform in (0, 1), from the id alone.
    uniform = (F.shiftrightunsigned(F.xxhash64(id_text, F.lit(seed)), 12) + 0.5) * F.lit(2.0**-52)
    rows = df.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        prose_share(F.col(text)).alias("weight"),
        uniform.alias("uniform"),
    )
    # The texts are read once; everything below works on the narrow rows.
    rows = cut_lineage(rows.select("key", "source", "size", "weight", (-F.log("uniform") / F.col("weight")).alias("order")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("weight").alias("mean_weight"))
    targets = fill_targets(shares(totals)).withColumnRenamed("source", "_source")
    # The share of average documents that come earlier: it rises with the key
    # and spreads the documents evenly over the buckets.
    bucket = F.floor(BUCKETS * (1 - F.exp(-F.col("order") * F.col("mean_weight"))))
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("bucket", bucket)
    sums = placed.groupBy("_source", "bucket").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    left = rest - F.col("earlier") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (
        placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("passes", passes)
        .select(
            F.col("key").alias(key),
            "source",
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"),
        )
    )
