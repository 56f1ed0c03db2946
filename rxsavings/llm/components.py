"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsavings.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is its smallest member.

    Each turn moves every node onto its neighbour that comes first in a hashed order and
    drops the links that fall inside a node.  The order is unrelated to the ids, so long
    chains shrink by a constant share per turn.  Groups are summed map-side before they are
    shuffled, and joins on a popular node may be split by adaptive execution.
    """
    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    members = written(links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                      .withColumn("node", F.col("id")), "members")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b"), F.col("b").alias("node")))
        moves = (both.union(both.select("a", F.col("a").alias("b"))).groupBy("a").agg(first["node"].alias("to")))
        moves = written(moves, "moves")
        members = written(members.join(moves, F.col("node") == F.col("a"), "left")
                          .select("id", F.coalesce("to", "node").alias("node")), "members")
        left, right = (moves.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        links = written(links.join(left, "a").join(right, "b").where("a_to != b_to")
                        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                        .distinct(), "links")
    smallest = members.groupBy("node").agg(F.min("id").alias("component"))
    return members.join(smallest, "node").select("id", "component")
