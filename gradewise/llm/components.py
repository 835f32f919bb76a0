"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.session import materialize


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach: (node, component).

    Each pass links a node's larger neighbours to its smallest one, then does
    the same with the smaller neighbours; passes double the reach of a label,
    so their number grows with the logarithm of the longest path. A node's
    smallest neighbour comes from a partial aggregation, so a hub of many
    edges is never gathered in one task. Edges with a NULL end, loops and
    repeated edges change nothing. Nodes without edges have no row.
    """
    links = materialize(
        edges.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        spread = (_with_smallest(both).filter("to > node")
                  .select(F.col("to").alias("node"), F.col("smallest").alias("to")).distinct())
        nearest = _with_smallest(spread)
        links = materialize(
            nearest.select(F.explode(F.array(
                F.struct("node", F.col("smallest").alias("to")),
                F.struct(F.col("to").alias("node"), F.col("smallest").alias("to")))).alias("link"))
            .select("link.*").filter("node != to").distinct())
        before, state = state, _state(links)
        if state == before:
            roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return links.select("node", F.col("to").alias("component")).union(roots)


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link the smallest node among its node and that node's ends."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(least, "node").withColumn("smallest", F.least("node", "least")).drop("least")


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link set that tells whether a pass changed it."""
    code = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(code)).first())
