"""Near duplicates: a Jaccard join of 5-word shingle sets with PartEnum signatures.

Sets of similar size (a band) are compared by cells: the hash domain is
partitioned into as many cells as the band needs, and a set's signatures are
the contents of its cells, alone or for short texts in every pair. Two sets
that differ in at most ``k`` shingles differ in at most ``k`` cells, so if
they fill more than ``k`` cells they share one, and some signature.

Three refinements keep this exact and small:

* Sets that fill too few cells are also partitioned twice as finely, and again,
  until they fill more than ``k``.
* Of single cells, each set gives only the ``k + 1`` fullest. The order depends
  on the content alone, so the first cell that two sets share is among them.
* Texts with equal sets are one set.

Sets with a common signature are candidates, and their true similarity decides.
In a group of sets with a common signature, each is first compared with two
others, which joins most of what belongs together. Where a group still falls into
several components, its sets are compared across them by ``between_groups``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import between_groups
from millrace.llm.components import connected_components
from millrace.llm.text_arrays import MULTIPLIER, SPACES, byte_table, mix, shingles, slices, words
from millrace.session import cut_lineage

SHINGLE = 5
WORD_VALUES = byte_table(SPACES)
# Bands up to this size use pairs of cells as signatures.
PAIRED_SIZE = 16
# Bits of the filter that tells which sets have candidates.
FILTER_BITS = 27


def text_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, sorted shingle hashes by text)`` for slices of a column.

    Texts with fewer words than a shingle have their whole sequence as the
    only one; texts without words have an empty set."""
    for first, data, offsets in slices(texts):
        starts, _, hashes = words(data, offsets, WORD_VALUES)
        runs_ = shingles(hashes, SHINGLE)
        bounds = np.searchsorted(starts, offsets)
        sets = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if 0 < high - low < SHINGLE:
                sets.append(shingles(hashes[low:high], high - low) + np.uint64(high - low))
            else:
                sets.append(np.unique(runs_[low : max(low, high - SHINGLE + 1)]))
        yield first, sets


def set_id(shingle_set: np.ndarray) -> int:
    """A 64-bit name for a set; 0 for the empty one."""
    if not len(shingle_set):
        return 0
    return int(mix(shingle_set.sum(keepdims=True) + np.uint64(len(shingle_set)))[0] | np.uint64(1))


def signatures(shingle_set: np.ndarray) -> np.ndarray:
    """The set's signatures in its own size band, and in the band below if
    similar sets can lie there."""
    size = len(shingle_set)
    band = size.bit_length()
    high, content = shingle_set >> np.uint64(32), mix(shingle_set + np.uint64(1))
    found = []
    for level in (band, band - 1) if -(-size * 4 // 5) < 1 << (band - 1) else (band,):
        # Similar sets a and b differ in at most (|a| + |b|) / 9 shingles, and a
        # set meets only smaller ones in the band below its own.
        allowed = (size + (size * 5 // 4 if level == band else (1 << level) - 1)) // 9
        cells = -(-3 * (1 << level) // 10) + 1
        filled = 0
        while filled <= allowed:
            cell = (high * np.uint64(cells)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            filled = len(starts)
            salt = np.uint64((level << 40) + (cells << 8))
            signature = mix(np.add.reduceat(content, starts) + mix(cell[starts] + salt))
            if 1 << level <= PAIRED_SIZE:
                every = np.zeros(cells, np.uint64)
                every[cell[starts].astype(np.int64)] = signature
                i, j = np.triu_indices(cells, 1)
                some = (every[i] | every[j]) != 0
                i, j = i[some], j[some]
                signature = mix(every[i] * np.uint64(MULTIPLIER) + every[j] + (i * cells + j).astype(np.uint64))
            elif filled > allowed + 1:
                fullness = np.diff(np.append(starts, size))
                signature = signature[np.lexsort((signature, -fullness))[: allowed + 1]]
            found.append(signature)
            cells *= 2
    return np.concatenate(found)


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, text`` to ``key, n_shingles, set``."""
    for batch in batches:
        for first, sets in text_sets(batch.column("text")):
            yield pa.RecordBatch.from_pydict(
                {
                    "key": batch.column("key").slice(first, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set": pa.array(np.array([set_id(s) for s in sets], np.uint64).view(np.int64)),
                }
            )


def sign_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text`` to ``signature, set, size``.

    What sets of the same slice have in common is settled here: a signature
    leaves the slice once, and each further set that has it is paired with the
    first and the previous one under signatures of their own. So a signature that a large share of
    all texts have does not send all of them to one task."""
    for batch in batches:
        for _, sets in text_sets(batch.column("text")):
            different = {set_id(s): s for s in sets if len(s)}
            if not different:
                continue
            signed = [signatures(s) for s in different.values()]
            names = np.array(list(different), np.uint64)
            sizes = np.array([len(s) for s in different.values()], np.int32)
            signature = np.concatenate(signed)
            owner = np.repeat(np.arange(len(signed)), [len(s) for s in signed])
            order = np.lexsort((names[owner], signature))
            signature, owner = signature[order], owner[order]
            first = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
            leader = np.repeat(owner[first], np.diff(np.append(first, len(owner))))
            previous = np.concatenate((owner[:1], owner[:-1]))
            later = np.ones(len(owner), bool)
            later[first] = False
            partner = np.concatenate([leader[later], previous[later]])
            pairs = np.unique(np.stack([partner, np.tile(owner[later], 2)], 1), axis=0)
            signature, leader = signature[first], owner[first]
            own = mix(names[pairs[:, 0]] * np.uint64(MULTIPLIER) + names[pairs[:, 1]])
            at = np.concatenate([leader, pairs[:, 0], pairs[:, 1]])
            yield pa.RecordBatch.from_pydict(
                {
                    "signature": pa.array(np.concatenate([signature, own, own]).view(np.int64)),
                    "set": pa.array(names[at].view(np.int64)),
                    "size": pa.array(sizes[at]),
                }
            )


def sign_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set, content`` to ``signature, set, size`` for all signatures of each set."""
    for batch in batches:
        sets = [np.frombuffer(content.as_buffer(), np.uint64) for content in batch.column("content")]
        signed = [np.unique(signatures(s)) for s in sets]
        owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in signed]))
        yield pa.RecordBatch.from_pydict(
            {
                "signature": pa.array(np.concatenate([np.zeros(0, np.uint64), *signed]).view(np.int64)),
                "set": batch.column("set").take(owner),
                "size": pa.array([len(s) for s in sets], pa.int32()).take(owner),
            }
        )


def among(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which names the bitmap has; a few others may seem to be in it."""
    bit = (names >> np.uint64(1)) & np.uint64((1 << FILTER_BITS) - 1)
    return (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def set_contents(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``text`` to ``set, content`` for sets that may be among the wanted ones."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in text_sets(batch.column("text")):
                different = {set_id(s): s for s in sets if len(s)}
                names = np.array(list(different), np.uint64)
                names = names[among(names, wanted)]
                content = pa.array([different[int(n)].tobytes() for n in names], pa.binary())
                yield pa.RecordBatch.from_pydict({"set": pa.array(names.view(np.int64)), "content": content})

    return contents


def contents_among(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``set, content`` of sets that may be among the wanted ones."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(among(batch.column("set").to_numpy().view(np.uint64), wanted)))

    return keep


def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets have a Jaccard similarity of 0.8 or more."""
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= 80 * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def filter_bits(sets: DataFrame) -> np.ndarray:
    """A bitmap of the sets' names, of fixed size (16 MB)."""
    bit = F.shiftrightunsigned("set", 1).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    rows = sets.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["n"] - 1) * len(part) : row["n"] * len(part)] = part
    return bits


def verified(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar."""
    x = contents.select(F.col("set").alias("a"), F.col("content").alias("x"))
    y = contents.select(F.col("set").alias("b"), F.col("content").alias("y"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").mapInArrow(similar, "a long, b long")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of sets that share a signature, with the number of
    signatures ``shared``: each set with the first and with the previous one
    of every group. Only ``sized`` pairs can be similar."""
    signed = texts.mapInArrow(sign_sets, "signature long, set long, size int")
    group = Window.partitionBy("signature").orderBy("set")
    item = F.struct("set", "size")
    grouped = signed.select("set", "size", F.first(item).over(group).alias("first"), F.lag(item).over(group).alias("previous"))
    near = grouped.where("previous is not null").select(
        "set", "size", F.explode(F.array_distinct(F.array("first", "previous"))).alias("other")
    )
    # Similar sets have similar sizes.
    sized = 5 * F.least("size", "other.size") >= 4 * F.greatest("size", "other.size")
    pairs = near.where(F.col("other.set") != F.col("set"))
    return pairs.groupBy(F.least("set", "other.set").alias("a"), F.greatest("set", "other.set").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.first(sized).alias("sized")
    )


def open_groups(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``set, component`` for all sets of the components that some pair connects
    with another one."""
    for end in ("a", "b"):
        named = known.select(F.col("vertex").alias(end), F.col("component").alias(f"component_{end}"))
        pairs = pairs.join(named, end, "left").withColumn(f"component_{end}", F.coalesce(f"component_{end}", end))
    ends = F.explode(F.array("component_a", "component_b")).alias("component")
    touched = pairs.where("component_a != component_b").select(ends).distinct()
    roots = touched.select(F.col("component").alias("set"), "component")
    return known.join(touched, "component").select(F.col("vertex").alias("set"), "component").union(roots).distinct()


def links_between(contents: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and as many more as connect all similar sets of different groups.

    Where a signature's sets have many pairs, each is first linked with its
    nearest, and all pairs are tried only between the components that remain."""

    def similar_among(pairs: DataFrame) -> DataFrame:
        compared = filter_bits(pairs.select(F.explode(F.array("a", "b")).alias("set")))
        return cut_lineage(verified(pairs, contents.mapInArrow(contents_among(compared), "set long, content binary")))

    signed = cut_lineage(contents.mapInArrow(sign_contents, "signature long, set long, size int").join(groups, "set"))
    found = cut_lineage(between_groups.pairs_between(signed, contents, whole=False))
    links = links.union(similar_among(found.where("crowded is null")))
    crowded = found.where("crowded is not null").select(F.col("crowded").alias("signature")).distinct()
    if crowded.isEmpty():
        return links
    merged = connected_components(links).select(F.col("vertex").alias("set"), "component")
    left = signed.drop("component").join(crowded, "signature").join(merged, "set", "left")
    left = cut_lineage(left.withColumn("component", F.coalesce("component", "set")))
    return links.union(similar_among(cut_lineage(between_groups.pairs_between(left, contents, whole=True))))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles`` and ``component_id``,
    the smallest key reachable over pairs of texts whose sets of 5-word
    shingles have a Jaccard similarity of at least 0.8.

    Words are split at ASCII white space, and A-Z count as a-z. Null texts and
    texts without words have no shingles and are linked with nothing. Keys
    may have any type with an order; rows with equal keys must have equal texts.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    described = cut_lineage(rows.mapInArrow(describe_sets, f"key {kind}, n_shingles long, set long"))
    texts = rows.select("text").where("text is not null")
    pairs = cut_lineage(candidate_pairs(texts))
    bits = filter_bits(pairs.select(F.explode(F.array("a", "b")).alias("set")))
    contents = cut_lineage(texts.mapInArrow(set_contents(bits), "set long, content binary").dropDuplicates(["set"]))
    # Most links appear between each set and its likeliest partner.
    likeliest = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("shared"), "a"))
    first_pairs = pairs.where("sized").withColumn("rank", likeliest).where("rank = 1")
    links = cut_lineage(verified(first_pairs, contents))
    groups = cut_lineage(open_groups(pairs, connected_components(links)))
    unsettled = contents.mapInArrow(contents_among(filter_bits(groups)), "set long, content binary")
    links = links_between(unsettled, groups, links)
    classes = connected_components(links).select(F.col("vertex").alias("set"), "component")
    placed = described.join(classes, "set", "left").withColumn("class", F.coalesce("component", "set"))
    first = placed.where("n_shingles > 0").groupBy("class").agg(F.min("key").alias("component_id"))
    # Texts without words would all meet in one class; each is its own.
    return placed.join(first, "class", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )
