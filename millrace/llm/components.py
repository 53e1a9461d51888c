"""Connected components of a graph held in a DataFrame.

Large-star and small-star steps in turn hang every vertex directly below the
smallest vertex of its component. Each step is a grouped minimum and a join,
so a vertex may have any number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import cut_lineage

# Edges that a task handles on average. Graphs are often small, and each of the many
# steps would otherwise run a task and write files for every shuffle partition.
TASK_EDGES = 200_000


def _star(edges: DataFrame, large: bool, tasks: int) -> DataFrame:
    """Link neighbours of each vertex to the smallest of them and itself: its
    larger neighbours in a large star, the others and itself in a small one."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(turned) if large else edges
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = around.join(least, "a").where("b > a" if large else "b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        linked = linked.union(least.select("a", F.col("root").alias("b")))
    return linked.where("a != b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex with an edge, where ``component``
    is the smallest vertex reachable. ``edges`` has columns ``a`` and ``b`` in
    any order and number; null ends and loops are passed over."""
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        tasks = -(-seen[0] // TASK_EDGES)
        edges = cut_lineage(_star(_star(edges.coalesce(tasks), True, tasks), False, tasks))
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots)
