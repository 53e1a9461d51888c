"""Fill-in-the-middle examples: a text cut in three, with its middle at the end.

The cuts lie between code points, while texts are stored as UTF-8. To find the
byte where the n-th code point ends, the bytes of many texts are viewed as
64-bit words. A few shifts mark the last byte of every code point in a word,
the marks are counted per word and summed up, a binary search finds the word
of a cut, and one multiplication finds the byte within it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.text_arrays import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# In each byte of a word: its lowest and its highest bit.
LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
CUTS = "struct<n:long,first:long,second:long,first_byte:int,second_byte:int>"


class CodePoints:
    """Counts and finds code points in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # Bytes of the form 10xxxxxx continue a code point, all others start one.
        starts = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & LOW
        # A byte ends a code point if the next byte starts one.
        self.ends = starts[:-1] >> np.uint64(8) | starts[1:] << np.uint64(56)
        self.counts = np.bitwise_count(self.ends).astype(np.int64)
        self.upto = np.cumsum(self.counts)

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many code points end before each of these bytes."""
        word, inside = byte // 8, (byte % 8).astype(np.uint64)
        earlier = self.ends[word] & ((np.uint64(1) << inside * np.uint64(8)) - np.uint64(1))
        return self.upto[word] - self.counts[word] + np.bitwise_count(earlier)

    def end(self, rank: np.ndarray) -> np.ndarray:
        """The byte after each code point, numbered from 1; 0 gives 0."""
        word = np.searchsorted(self.upto, rank)
        left = (rank - self.upto[word] + self.counts[word]).astype(np.uint64)
        # Each byte of the product holds the marks up to that byte, 8 at most.
        reached = ((self.ends[word] * LOW | HIGH) - left * LOW) & HIGH
        return np.where(rank > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def cut_points(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Draw two cuts in each text from two numbers."""
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)]).astype(np.int64)
    parts = [np.zeros((5, 0), np.int64)]
    for row, data, offsets in slices(texts):
        points = CodePoints(data)
        ranks = points.before(offsets)
        n = np.diff(ranks)
        cuts = np.sort(draws[:, row : row + len(n)] % (n + 1), axis=0)
        # A cut before the first code point is where the text starts.
        places = np.where(cuts > 0, points.end(ranks[:-1] + cuts), offsets[:-1]) - offsets[:-1]
        parts.append(np.concatenate((n[None], cuts, places)))
    n, first, second, first_byte, second_byte = np.concatenate(parts, axis=1)
    columns = [pa.array(c) for c in (n, first, second)] + [pa.array(c.astype(np.int32)) for c in (first_byte, second_byte)]
    return pa.StructArray.from_arrays(columns, ["n", "first", "second", "first_byte", "second_byte"])


def draw(key: Column, seed: int, place: int) -> Column:
    """The ``place``-th 32-bit number that belongs to a key."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * place - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20
) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n`` (code points), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut at two places drawn from their key. Of
    these, ``suffix_first`` percent get the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. The rest, empty texts, and texts that hold one
    of the markers stay as they are, with the form ``plain`` and no counts.
    Null texts are empty. Null keys all draw the same numbers, as do repeated rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    cuts = F.arrow_udf(cut_points, CUTS)(whole, draw(F.col(key), seed, 1), draw(F.col(key), seed, 2))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = marked | (F.col("text") == "") | (draw(F.col("key"), seed, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(F.col("key"), seed, 4) % 100 < suffix_first, "spm").otherwise("psm")
    rows = df.select(F.col(key).alias("key"), whole.alias("text"), cuts.alias("cuts")).withColumn("form", form)
    data, first, second = F.col("text").cast("binary"), F.col("cuts.first_byte"), F.col("cuts.second_byte")
    prefix = F.concat(F.lit(PREFIX), F.substring(data, F.lit(1), first).cast("string"))
    middle = F.concat(F.lit(MIDDLE), F.substring(data, first + 1, second - first).cast("string"))
    suffix = F.concat(F.lit(SUFFIX), F.substring(data, second + 1, F.octet_length("text")).cast("string"))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("key").alias(key),
        F.col("cuts.n").alias("n"),
        "form",
        F.when(cut, F.col("cuts.first")).alias("prefix_chars"),
        F.when(cut, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    # Cut texts hold no marker of their own, so the parts are just four.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(output)
    )
