"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import cut_lineage, drop_table


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction: link every node's larger neighbours, then its smaller ones, to its least neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionAll(low).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` but each component's least node.

    ``component`` is the least node reachable.  Rounds go on until an edge
    table repeats, which takes about the logarithm of the longest path; each
    round is written out, so a lost executor repeats one round at most.
    """
    table = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = table.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            return table.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, last = now, table
        table = cut_lineage(_stars(last))
        drop_table(last)
