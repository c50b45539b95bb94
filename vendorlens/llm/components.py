"""Connected components of a graph of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.tasks import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of the (a, b) ``links``; nodes of one
    component share a root, which is one of them.

    Each pass moves every node to the neighbour (or itself) that comes first
    in an order drawn anew for the pass, and joins the links of merged nodes.
    About half of the nodes are left after a pass, so the number of passes
    grows with the logarithm of the largest component.
    """
    edges = scratch.store(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.lit(len(moves))

        def ranked(name: str):
            return F.struct(F.xxhash64(order, name).alias("rank"), F.col(name).alias("node"))

        both = edges.union(edges.select("b", "a"))
        move = scratch.store(
            both.groupBy("a")
            .agg(F.min(ranked("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", ranked("a"))["node"].alias("root"))
        )
        moves.append(move)
        merged = (
            edges.join(move.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where(F.col("ra") != F.col("rb"))
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
        )
        edges, done = scratch.store(merged), edges
        scratch.drop(done)
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[-1]
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = move.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
