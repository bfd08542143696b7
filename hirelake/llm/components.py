"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    A large star moves the larger neighbours, a small star the others and the
    node. Edges run from the larger node ``u`` to the smaller node ``v``.
    """
    swapped = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    sides = edges.unionByName(swapped) if large else edges
    hubs = sides.groupBy("u").agg(F.min("v").alias("hub")).withColumn("hub", F.least("u", "hub"))
    moved = sides.where("v > u") if large else edges
    linked = moved.join(hubs, "u").select(F.col("v").alias("u"), F.col("hub").alias("v"))
    if not large:
        linked = linked.unionByName(hubs.select("u", F.col("hub").alias("v")))
    return linked.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node with an edge.

    ``edges`` has two columns ``u`` and ``v`` in any order; repeats and loops do
    no harm. Each round is written to the shared folder.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    edges = stored(edges, "links")
    seen = None
    while True:
        edges = stored(_stars(_stars(edges, large=True), large=False), "links", instead_of=edges)
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.count_distinct("u")
        ).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
