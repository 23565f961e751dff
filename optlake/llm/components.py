"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.llm.tables import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component): each node of an edge and the smallest node reachable from it.

    ``edges`` has integer columns a and b. Alternating steps link every node's
    larger neighbours, then its smaller ones, to the smallest node it knows, until
    nothing changes; a few steps suffice, however long the chains. A node with very
    many neighbours is reduced by partial aggregation, and joins spread its rows.
    Each step is written to the shared checkpoint folder.
    """
    current = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct(), "edges")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(roots, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
            F.struct("a", F.col("root").alias("b")))).alias("edge")).select("edge.*").where("a > b").distinct())
        current = materialise(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
