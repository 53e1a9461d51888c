"""Equal texts by radix partitioning from the first byte on.

All texts start in groups by length. Each round splits every group by its next
bytes and drops the texts that are alone, until what is left has ended. Texts
are compared byte by byte; no digest decides. Pieces grow from round to round,
so that a text of any length ends after a few rounds.

Copies that arrive in the same batch are merged before the first split, so a
text that a third of all rows share enters the rounds about once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import work_path

# Bytes that the first round splits by, and how much longer each next piece is.
FIRST_PIECE = 64
GROWTH = 64
LONGEST_PIECE = 1 << 30


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case A-Z and keep each text on the first of its rows in a batch;
    ``holder`` is that row's number."""
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch["text"].cast(pa.large_string()), "")).cast(pa.large_binary())
        codes = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        _, first = np.unique(codes, return_index=True)
        holder = first[codes]
        copies = pa.array(holder != np.arange(len(codes)))
        yield pa.RecordBatch.from_pydict(
            {
                "key": batch["key"],
                "row": batch["row"],
                "holder": batch["row"].take(pa.array(holder)),
                "text": pc.if_else(copies, pa.scalar(None, pa.large_binary()), texts).cast(pa.binary()),
            }
        )


def split_to_the_end(texts: DataFrame) -> DataFrame:
    """``holder, root``: for each text that another holder has too, the smallest
    holder of that text. ``texts`` has ``holder`` and ``text`` (binary)."""
    alive = texts.select("holder", F.octet_length("text").cast("long").alias("root"), F.col("text").alias("rest"))
    ended, width = [], FIRST_PIECE
    while True:
        pieces = alive.select(
            "holder",
            "root",
            F.substring("rest", 1, width).alias("piece"),
            F.substring("rest", width + 1, 2**31 - 1).alias("rest"),
        )
        groups = pieces.groupBy("root", "piece").agg(F.min("holder").alias("next"), F.count(F.lit(1)).alias("texts"))
        # Groups grow with the texts, so they are never broadcast.
        shared = groups.where("texts > 1").drop("texts").hint("merge")
        alive = stored(pieces.join(shared, ["root", "piece"]).select("holder", F.col("next").alias("root"), "rest"), "radix_texts")
        # Texts of a group are equally long and end together.
        ended.append(alive.where(F.octet_length("rest") == 0).select("holder", "root"))
        alive = alive.where(F.octet_length("rest") > 0)
        if alive.isEmpty():
            return reduce(DataFrame.union, ended)
        width = min(width * GROWTH, LONGEST_PIECE)


def equal_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``keep_id`` (the largest key with the
    same text), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` (of the text in lower case, as hexadecimal digits).

    Texts are equal when they are identical after lower-casing A-Z. Null counts
    as empty, and empty texts are equal. Null keys rank below all others. One
    row of each group is kept: of repeated rows with the largest key, any one.
    """
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    rows = stored(rows.mapInArrow(merge_copies, f"key {kind}, row long, holder long, text binary"), "merged_copies")
    texts = rows.where("text is not null")
    # Most rows are merged or alone: only counts and the best row move on.
    held = rows.withColumn("text_sha256", F.sha2("text", 256)).groupBy("holder").agg(
        F.max(F.struct("key", "row")).alias("best"), F.count(F.lit(1)).alias("size"), F.max("text_sha256").alias("text_sha256")
    )
    held = stored(
        held.join(split_to_the_end(texts), "holder", "left")
        .withColumn("root", F.coalesce("root", "holder")),
        "text_holders",
    )
    groups = held.groupBy("root").agg(F.max("best").alias("best"), F.sum("size").alias("group_size"))
    settled = held.select("holder", "root", "text_sha256").join(groups, "root")
    return rows.select("key", "row", "holder").join(settled, "holder").select(
        F.col("key").alias(key),
        F.col("best.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
