"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import cut_lineage

#: Edges that a task handles at least. A small graph in very many tasks costs more disk for their files than for its edges.
TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of `edges` (a long, b long) with the smallest id it can reach.

    Returns (id, component) for vertices that have an edge. Each step hooks all
    neighbours of a vertex to the smallest of them, first the larger and then the
    smaller neighbours, until every component is a star; the number of steps grows
    with the logarithm of the component's size. No neighbour list is ever
    gathered: only minima are aggregated and joined back. Every step is
    written to the shared checkpoint folder. The number of tasks follows that of the edges.
    """
    edges = cut_lineage(edges.where("a is not null and b is not null and a <> b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    tasks = edges.count() // TASK_EDGES + 1
    edges, before = edges.coalesce(tasks), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = cut_lineage(small.where("u <> v").coalesce(tasks).distinct().coalesce(tasks))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
