"""Every pair of similar shingle sets that lie in different groups.

Sets with a common signature are compared by short parities, which never make
two sets look more different than they are, so no similar pair is lost. Large
groups of such sets are compared in blocks, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARITY_WORDS = 16
# Sets that one task compares with each other; larger groups are split.
BLOCK = 2_000

Batches = Iterator[pa.RecordBatch]


def parity(shingle_set: np.ndarray) -> bytes:
    """For each of 1,024 cells, whether the set has an odd number of shingles in
    it. Sets whose parities differ in n cells differ in n shingles at least."""
    cell = (shingle_set & np.uint64(PARITY_WORDS * 64 - 1)).astype(np.int64)
    odd = np.bincount(cell, minlength=PARITY_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def add_parities(batches: Batches) -> Batches:
    """``set, content`` to ``set, parity``."""
    for batch in batches:
        parities = [parity(np.frombuffer(content.as_buffer(), np.uint64)) for content in batch.column("content")]
        yield pa.RecordBatch.from_pydict({"set": batch.column("set"), "parity": pa.array(parities, pa.binary())})


def compare(whole: bool) -> Callable[[Batches], Batches]:
    """``signature, members`` to the pairs ``a, b`` of members that may be similar.

    Unless the ``whole`` is asked for, a group with more pairs than members gives
    only each member's nearest partner, and its signature as ``crowded``."""

    def pairs(batches: Batches) -> Batches:
        for batch in batches:
            found, crowded = [np.zeros((0, 2), np.int64)], []
            for signature, members in zip(batch.column("signature").to_pylist(), batch.column("members")):
                rows = members.values
                names, sizes, groups = (rows.field(f).to_numpy() for f in ("set", "size", "component"))
                parities = np.frombuffer(b"".join(rows.field("parity").to_pylist()), np.uint64).reshape(-1, PARITY_WORDS)
                every, nearest, n = [], [], 0
                for i in range(len(names) - 1):
                    apart = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
                    differ = np.bitwise_count(parities[apart] ^ parities[i]).sum(axis=1, dtype=np.int64)
                    near = 9 * differ <= sizes[apart].astype(np.int64) + sizes[i]
                    near &= 5 * np.minimum(sizes[apart], sizes[i]) >= 4 * np.maximum(sizes[apart], sizes[i])
                    apart, differ = apart[near], differ[near]
                    if not len(apart):
                        continue
                    n += len(apart)
                    nearest.append(names[[i, apart[differ.argmin()]]][None])
                    if whole or n <= len(names):
                        every.append(np.stack([np.full(len(apart), names[i]), names[apart]], axis=1))
                if whole or n <= len(names):
                    found += every
                else:
                    found += nearest
                    crowded.append(signature)
            ends = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            none = [None] * len(crowded)
            columns = {"a": [*ends[:, 0].tolist(), *none], "b": [*ends[:, 1].tolist(), *none], "crowded": [None] * len(ends) + crowded}
            yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in columns.items()})

    return pairs


def pairs_between(signed: DataFrame, contents: DataFrame, whole: bool) -> DataFrame:
    """Pairs ``a < b`` of sets of different components among which are all
    similar ones, or the nearest ones only for ``crowded`` signatures.
    ``signed`` has ``signature, set, size, component``."""
    mixed = (
        signed.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low != high")
        .select("signature", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    )
    # Each part of a large group meets every part, itself included.
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    met = signed.join(mixed, "signature").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parities = contents.mapInArrow(add_parities, "set long, parity binary")
    blocks = met.join(parities, "set").groupBy("signature", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).agg(
        F.collect_list(F.struct("set", "size", "component", "parity")).alias("members")
    )
    return blocks.select("signature", "members").mapInArrow(compare(whole), "a long, b long, crowded long").distinct()
