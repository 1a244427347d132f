"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the least node around it: the larger neighbours
    if ``larger_only``, else the smaller ones and the node itself."""
    if larger_only:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = around.join(least.hint("merge"), around.a == least.node)
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.least("least", "node").alias("b"))
    else:
        moved = joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
    return moved.distinct()


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The stored edges, and their number and digest, which come from the write itself."""
    seen = Observation()
    kept = stored(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")), "edges")
    return kept, seen.get


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least member) for each node of the edges (a, b).

    Edges are turned step by step into stars around the least nodes; the number of
    steps grows with the logarithm of the longest path. Loops and repeated edges
    don't matter, and a node without an edge to another one is not returned.

    No table of nodes or edges is broadcast: Parquet files of ids are several times
    smaller than the same ids in the driver's memory, so their size misleads Spark.
    """
    stars, now = _stored_edges(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while now != before:
        before = now
        stars, now = _stored_edges(_towards_least(_towards_least(stars, True), False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
