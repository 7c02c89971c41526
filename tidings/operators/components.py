"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to one node of its component, as (id, root).

    Each round sends a node to its neighbour that comes first in a hashed order, follows that
    step once more and merges the nodes that meet.  The hashed order keeps chains short, so the
    number of rounds grows with the logarithm of the nodes.  An empty graph gives no rows.
    """
    edges = materialize(edges.where("a != b").select("a", "b"))
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b"), F.col("b").alias("to"))).alias("n")
        own = F.struct(F.xxhash64("a"), F.col("a").alias("to"))
        step = materialize(both.groupBy("a").agg(first).select("a", F.least("n", own)["to"].alias("to")))
        jump = step.join(step.select(F.col("a").alias("to"), F.col("to").alias("far")), "to") \
                   .select("a", F.col("far").alias("to"))
        jump = materialize(jump)
        moved = lambda df, name: df.join(jump.withColumnRenamed("a", name), name, "left") \
                                   .withColumn(name, F.coalesce("to", name)).drop("to")
        roots = jump.select(F.col("a").alias("id"), F.col("to").alias("root")) if roots is None \
            else materialize(moved(roots, "root").select("id", "root"))
        edges = materialize(moved(moved(edges, "a"), "b").where("a != b").select("a", "b").distinct())
    return roots
