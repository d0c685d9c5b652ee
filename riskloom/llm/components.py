"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, root``.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter, edges with a null end are ignored.  Nodes without an
    edge to another node do not appear.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour.  The
    number of passes grows with the logarithm of the longest path.  Each pass
    is written to the shared scratch folder, so a lost executor repeats one
    pass at most.
    """
    a, b = edges.columns
    current = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "component-edges",
    )
    state = None
    while True:
        current = materialize(_hand_smaller(_hand_larger(current)), "component-edges")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen


def _hand_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _hand_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
