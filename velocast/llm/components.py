"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.common import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node (and the node) to the least among them.

    The least neighbour is an aggregate with a partial step and the neighbours come back by
    a join, which Spark can split, so a node with a third of all edges needs no single task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The component of each node that occurs in ``edges`` (a, b), as (node, component).

    The component is its least node. Edges with a null end and loops are ignored, so a node
    without another edge has no row. Large-star and small-star steps alternate: the first
    links greater neighbours to the least one, the second the lesser ones, until nothing changes.
    Each round is written out, which keeps the plan short and survives lost executors.
    """
    now = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "edges")
    state = None
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_least(large)
        now = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .unionByName(small.select("a", F.col("m").alias("b")))
                          .filter("a <> b").distinct(), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
        state = seen
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
