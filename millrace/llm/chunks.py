"""Substring deduplication by winnowing.

A passage is repeated if LEAST_WORDS of its words in a row stand in an earlier
text. Comparing every such window of all texts would take one row per word, so
each window is first known by its anchor, the shorter run of words in it with
the smallest hash. Equal windows have equal anchors, and neighbouring windows
mostly share one. Only windows whose anchor occurs twice or more are compared,
all of them, so that repeated passages are found whole, from the first word to
the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.jaccard import among, filter_bits
from millrace.llm.text_arrays import SPACES, byte_table, shingles, slices, words

WORD_VALUES = byte_table(SPACES, fold_case=False)
# Repeated passages with fewer words are left alone.
LEAST_WORDS = 25


def anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of about half of ``size`` words, and for each window
    of ``size`` words the place of its anchor among them."""
    short = (size + 1) // 2
    runs = shingles(hashes, short)
    n = max(0, len(hashes) - size + 1)
    least, place = runs[:n].copy(), np.arange(n)
    for i in range(1, size - short + 1):
        smaller = np.flatnonzero(runs[i : i + n] < least)
        least[smaller], place[smaller] = runs[smaller + i], smaller + i
    return runs, place


def text_windows(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For slices of a column: the row, first word's number, start and end of
    each window of ``size`` words, its hash, and its anchor's place and hash."""
    for first, data, offsets in slices(texts):
        starts, ends, hashes = words(data, offsets, WORD_VALUES)
        runs, place = anchors(hashes, size)
        text = np.searchsorted(offsets, starts, "right") - 1
        at = np.flatnonzero(text[: len(place)] == text[size - 1 :])
        text, place = text[at], place[at]
        number = at - np.searchsorted(starts, offsets)[text]
        yield first + text, number, starts[at] - offsets[text], ends[at + size - 1] - offsets[text], shingles(hashes, size)[at], place, runs[place]


def text_anchors(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``text`` to one row ``set`` for each place that is an anchor."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, place, anchor in text_windows(batch.column("text"), size):
                _, once = np.unique(place, return_index=True)
                yield pa.RecordBatch.from_pydict({"set": pa.array(anchor[once].view(np.int64))})

    return found


def anchored_windows(size: int, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``key, text`` to one row for each window whose anchor may be among the
    wanted ones: its text's key, place, length and digest. The place holds the
    first word's number in the upper half and its first byte in the lower one,
    as one column takes less space in a shuffle than two."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number, start, stop, digest, _, anchor in text_windows(batch.column("text"), size):
                kept = among(anchor, wanted)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": batch.column("key").take(pa.array(row[kept])),
                        "place": pa.array((number[kept] << 32) + start[kept]),
                        "length": pa.array(stop[kept] - start[kept]),
                        "digest": pa.array(digest[kept].view(np.int64)),
                    }
                )

    return found


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per span that repeats an earlier text: ``key``, the byte range
    ``start`` to ``stop``, ``words``, and ``first_key``, the first text that has
    the span's first ``least_words`` words.

    Every run of ``least_words`` words or more that an earlier text has is
    found; white space between words may differ. Texts are in the order of their
    keys, and different texts must have different keys. Rows with the same key
    and text are one text, whose spans are given once. The first occurrence of
    a passage is no duplicate; later ones are, in the same text too. Null texts
    have no words.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    shared = rows.select("text").mapInArrow(text_anchors(least_words), "set long").groupBy("set").count().where("count > 1")
    windows = rows.mapInArrow(
        anchored_windows(least_words, filter_bits(shared)), f"key {kind}, place long, length long, digest long"
    )
    # Only digests and first places meet here, combined before the shuffle.
    firsts = windows.groupBy("digest").agg(F.min(F.struct("key", "place")).alias("first"))
    later = windows.join(firsts, "digest").where(F.struct("key", "place") > F.col("first"))
    later = later.select("key", "place", "length", F.col("first.key").alias("first_key"))
    number, start = F.shiftright("place", 32), F.col("place").bitwiseAND(F.lit((1 << 32) - 1))
    # Windows that overlap or follow one another form a span.
    in_text = Window.partitionBy("key").orderBy("place")
    opens = F.coalesce(number - F.shiftright(F.lag("place").over(in_text), 32) > least_words, F.lit(True))
    span = F.sum(F.col("opens").cast("int")).over(in_text)
    return (
        later.withColumn("opens", opens)
        .withColumn("span", span)
        .groupBy("key", "span")
        .agg(
            F.min(start).alias("start"),
            F.max(start + F.col("length")).alias("stop"),
            (F.max(number) - F.min(number) + least_words).cast("long").alias("words"),
            F.min_by("first_key", "place").alias("first_key"),
        )
        .select(F.col("key").alias(key), "start", "stop", "words", "first_key")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges in ``spans``, an array of structs with
    ``start`` and ``stop`` in ascending order."""
    kept = F.aggregate(
        spans,
        F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda a, s: F.struct(F.concat(a["kept"], byte_range(text, a["at"], s["start"])).alias("kept"), s["stop"].alias("at")),
        lambda a: F.concat(a["kept"], byte_range(text, a["at"], F.octet_length(text).cast("long"))),
    )
    return kept.cast("string")


def byte_range(text: Column, start: Column, stop: Column) -> Column:
    return F.substring(text.cast("binary"), (start + 1).cast("int"), (stop - start).cast("int"))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``df`` with every repeated span cut out of its text; texts that consist
    of repeats only become empty. All columns and rows stay."""
    spans = repeated_spans(df, key, text, least_words)
    cuts = spans.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    # Rows travel whole, so their columns may have any names.
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key")).join(cuts, "key", "left")
    before = F.col("row")[text]
    after = F.when(F.col("cuts").isNull(), before).otherwise(without_spans(before, F.col("cuts")))
    return rows.select(*[(after if name == text else F.col("row")[name]).alias(name) for name in df.columns])
