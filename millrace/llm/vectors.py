"""Near-duplicate embeddings over navigable small-world graphs.

Vectors are dealt to shards, and each shard holds a hierarchical navigable
small-world graph (HNSW) of its vectors. Every vector is looked up in every
shard of its label. A beam search walks the graph towards the query; then the
walk goes on through all similar vectors, so that large groups are found whole.
Each shard measures its recall on sample queries against a full comparison and
widens the beam until the audit passes. Similarity is decided by the exact
cosine in double precision.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.session import cut_lineage

# Vectors in a shard, about: one task builds and searches one shard.
SHARD_ROWS = 20_000
NEIGHBOURS = 12
BUILD_BEAM = 48
FIRST_BEAM = 32
AUDIT_QUERIES = 64
AUDIT_RECALL = 0.99
# Vectors this much below the threshold still lead to further ones.
MARGIN = 0.05


class SmallWorld:
    """An HNSW graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        levels = np.random.Generator(np.random.PCG64(seed)).exponential(1 / np.log(NEIGHBOURS), len(vectors)).astype(int)
        self.layers: list[dict[int, list[int]]] = []
        self.entry = 0
        for node, level in enumerate(levels.tolist()):
            self.insert(node, level)
        # Links were dropped on one side only; with both sides, whatever can
        # be left can be reached.
        for node, links in self.layers[0].items() if self.layers else ():
            for other in links[:]:
                if node not in self.layers[0][other]:
                    self.layers[0][other].append(node)

    def insert(self, node: int, level: int) -> None:
        query, start = self.vectors[node], [self.entry]
        for height in range(len(self.layers) - 1, -1, -1):
            layer = self.layers[height]
            found = self.search(query, start, layer, BUILD_BEAM if height <= level else 1)
            start = [i for _, i in found]
            if height <= level:
                layer[node] = self.spread(found)
                for other in layer[node]:
                    links = layer[other]
                    links.append(node)
                    if len(links) > 2 * NEIGHBOURS:
                        near = self.vectors[links] @ self.vectors[other]
                        order = np.argsort(-near, kind="stable")
                        layer[other] = self.spread([(near[i], links[i]) for i in order])
        while len(self.layers) <= level:
            self.layers.append({node: []})
            self.entry = node

    def spread(self, found: list[tuple[float, int]]) -> list[int]:
        """Neighbours in different directions: nearest first, leaving out those
        nearer to a chosen one than to the node; the nearest of them fill up."""
        chosen: list[int] = []
        passed: list[int] = []
        for near, i in found:
            if len(chosen) == NEIGHBOURS:
                break
            if not chosen or (self.vectors[chosen] @ self.vectors[i]).max() < near:
                chosen.append(i)
            else:
                passed.append(i)
        return chosen + passed[: NEIGHBOURS - len(chosen)]

    def search(self, query: np.ndarray, start: list[int], layer: dict[int, list[int]], beam: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest nodes that a best-first walk finds, nearest first."""
        seen = set(start)
        near = (self.vectors[start] @ query).tolist()
        open_ = [(-s, i) for s, i in zip(near, start)]
        best = list(zip(near, start))
        heapq.heapify(open_)
        heapq.heapify(best)
        while len(best) > beam:
            heapq.heappop(best)
        while open_:
            far, node = heapq.heappop(open_)
            if len(best) >= beam and -far < best[0][0]:
                break
            fresh = [i for i in layer[node] if i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, i in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heapq.heappush(best, (s, i))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, i))
                else:
                    continue
                heapq.heappush(open_, (-s, i))
        return sorted(best, reverse=True)

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Nodes with a similarity of at least ``least``."""
        start = [self.entry]
        for layer in reversed(self.layers[1:]):
            start = [self.search(query, start, layer, 1)[0][1]]
        found = self.search(query, start, self.layers[0], beam)
        edge = [i for s, i in found if s >= least]
        similar, seen = set(edge), {i for _, i in found}
        while edge:
            fresh = list({j for i in edge for j in self.layers[0][i]} - seen)
            if not fresh:
                break
            seen.update(fresh)
            near = self.vectors[fresh] @ query
            similar.update(i for i, s in zip(fresh, near) if s >= least)
            edge = [i for i, s in zip(fresh, near) if s >= least - MARGIN]
        return np.fromiter(similar, np.int64, len(similar))


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float) -> int:
    """The beam at which sample queries find AUDIT_RECALL of what a full
    comparison finds. At the graph's size the search is a full comparison."""
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDIT_QUERIES, len(queries))).astype(int)]
    there = [(graph.vectors @ q >= least).sum() for q in sample]
    beam = FIRST_BEAM
    while beam < len(graph.vectors):
        if sum(len(graph.within(q, least, beam)) for q in sample) >= AUDIT_RECALL * sum(there):
            break
        beam *= 2
    return beam


def build_graph(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's rows to one row with its graph."""
    rows = rows.sort_values("id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    graph = SmallWorld(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    packed = cloudpickle.dumps((graph, vectors, rows["id"].to_numpy(), rows["copies"].to_numpy()))
    return pd.DataFrame({"label": [key[0]], "shard": [key[1]], "graph": [packed]})


def shard_links(least: float) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Look a block of vectors up in one shard.

    Gives each vector's number of similar ones in ``n``, and pairs ``id,
    other`` that connect what the found links connect. There are fewer such
    pairs than vectors, while a large group has links between all its members."""

    def links(key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"id": [], "n": [], "other": []})
        graph, vectors, ids, copies = pickle.loads(shard["graph"].iloc[0])
        queries = np.stack(block["vector"].to_numpy()).astype(np.float64)
        sizes, norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        units = queries / norms[:, None]
        beam = audited_beam(graph, units, least - 1e-9)
        above: dict[int, int] = {}

        def root(i: int) -> int:
            while (up := above.setdefault(i, i)) != i:
                above[i] = i = above[up]
            return i

        counts, pairs = [], []
        for i, query, unit, norm in zip(block["id"].tolist(), queries, units, norms):
            near = graph.within(unit, least - 1e-9, beam)
            near = near[vectors[near] @ query / (sizes[near] * norm) >= least]
            near = near[ids[near] != i]
            counts.append((i, int(copies[near].sum()), None))
            top = root(i)
            for other in ids[near].tolist():
                below = root(other)
                if below != top:
                    above[below] = top
                    pairs.append((i, 0, other))
        return pd.DataFrame(counts + pairs, columns=["id", "n", "other"]).astype({"other": "Int64"})

    return links


def near_duplicate_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93
) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links`` (other vectors of the
    same label with a cosine of at least ``least``), ``component_id`` (the
    smallest key reachable over links) and ``kept`` (whether that is its own).

    Keys must be integers and unique. Rows without a label, and vectors that
    are null, empty or zero or hold null, NaN or infinite parts, are linked
    with nothing. Equal vectors are looked up once.
    """
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    proper = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & proper & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    # Adding 0 makes a negative zero equal to zero.
    same = good.withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    groups = cut_lineage(same.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    shards = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    dealt = groups.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    kind = rows.schema["label"].dataType.simpleString()
    graphs = cut_lineage(
        dealt.select("label", "shard", "id", "vector", "copies")
        .groupBy("label", "shard")
        .applyInPandas(build_graph, f"label {kind}, shard int, graph binary")
    )
    # Every block of vectors (a shard's own) meets every shard of its label.
    numbers = F.sequence(F.lit(0), F.col("shards") - 1)
    blocks = dealt.select("label", F.col("shard").alias("block"), "id", "vector", F.explode(numbers).alias("shard"))
    sought = graphs.join(shards, "label").select("label", "shard", "graph", F.explode(numbers).alias("block"))
    meet = ["label", "shard", "block"]
    found = cut_lineage(
        sought.groupBy(*meet).cogroup(blocks.groupBy(*meet)).applyInPandas(shard_links(least), "id long, n long, other long")
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    settled = (
        groups.join(counts, "id")
        .join(classes, groups["id"] == classes["vertex"], "left")
        .select("label", "vector", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = same.join(settled, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(key), "n_links", F.col("component_id").cast("long").alias("component_id"), (F.col("id") == F.col("component_id")).alias("kept")
    )
