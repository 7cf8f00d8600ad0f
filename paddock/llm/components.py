"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as (node, root).

    ``edges`` has columns a and b of one orderable type; their order does not
    matter and repeated edges or loops do no harm. Alternates two steps that hang
    every node's neighbours on the smallest one, until only stars are left, which
    takes about log(n) rounds. Each round is a few joins on the edges, with no
    list of neighbours held anywhere, and is staged so that lost executors cost
    one round at most.
    """
    edges = staged(_oriented(edges), "edges")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        edges = staged(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour, or on itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = (edges.join(least, "a").where("b != least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _oriented(moved.unionByName(least.select("a", F.col("least").alias("b"))))
