"""Connected components of an edge table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.session import fresh_dir, store


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges ``(a, b)`` with ``a > b``: link a node's neighbours to its smallest
    neighbour, either the larger neighbours of every node or the smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger \
        else edges
    # The hashed key makes Spark shuffle both sides for the join, so that it can split the
    # neighbours of one popular node over several tasks.
    least = both.groupBy("a").agg(F.min("b").alias("_m")) \
        .select(F.xxhash64("a").alias("_k"), F.col("a").alias("_a"), F.least("_m", "a").alias("_m"))
    joined = both.withColumn("_k", F.xxhash64("a")).join(least, "_k").where(F.col("a") == F.col("_a"))
    if larger:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                              F.col("_m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("_m").alias("b")).unionByName(
            least.select(F.col("_a").alias("a"), F.col("_m").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a, b`` of one orderable type) that is not its
    component's smallest node, which is the root.

    Alternating star steps shrink every component to a star around its smallest node in a number of
    rounds that grows with the logarithm of its size.  Each round is stored in the shared folder.
    """
    folder = fresh_dir(edges.sparkSession, "components")
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()
    current = store(ordered, f"{folder}/0")

    def summary(table: DataFrame) -> tuple:
        value = F.xxhash64("a", "b").cast("decimal(38,0)")
        return tuple(table.agg(F.count("*"), F.sum(value)).first())

    before, step = summary(current), 0
    while True:
        step += 1
        current = store(_star(_star(current, larger=True), larger=False), f"{folder}/{step}")
        now = summary(current)
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
