"""Connected components of a graph given as links between ids.

Every round orders the ids anew by a seeded hash. Each id moves to the first id,
in that order, among itself and its neighbours, and the links are rewritten to
the ids moved to. Loops and repeated links are dropped, so on average about half
of the ids of any graph are gone after a round, long chains included, and the
number of rounds grows with the logarithm of the number of ids. Each round's
moves are checkpointed and chained at the end.

A hot id (the centre of a very large group) only meets a ``min`` per id, which
is combined on the map side, and equi-joins, which AQE splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_dir


def linked_components(edges: DataFrame) -> DataFrame:
    """(id, label) for every id with a link to another id; label is its component's smallest id.

    ``edges`` has columns (a, b), undirected; repeats, loops and nulls are allowed.
    """
    shared_dir(edges.sparkSession)  # makes sure a checkpoint folder is set
    links = _normal(edges.select("a", "b")).checkpoint()
    moves = []
    while not moves or not links.isEmpty():
        moves.append(_moves(links, seed=len(moves)).checkpoint())
        links = _normal(_rewrite(_rewrite(links, "a", moves[-1]), "b", moves[-1])).checkpoint()

    roots = moves.pop()
    while moves:
        onward = roots.select(F.col("id").alias("to"), F.col("to").alias("_end"))
        roots = moves.pop().join(onward, "to", "left").select("id", F.coalesce("_end", "to").alias("to"))
    roots = roots.checkpoint()
    smallest = roots.groupBy("to").agg(F.min("id").alias("label"))
    return roots.join(smallest, "to").select("id", "label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``id``) with the smallest id of its component (column ``label``)."""
    linked = linked_components(edges).withColumnRenamed("label", "_label")
    return nodes.select("id").join(linked, "id", "left").select(
        "id", F.coalesce(F.col("_label"), F.col("id")).alias("label")
    )


def _normal(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end first; no loops."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _moves(links: DataFrame, seed: int) -> DataFrame:
    """(id, to): for each linked id the first of itself and its neighbours in the seed's order."""

    def place(column: str):
        return F.struct(F.xxhash64(F.lit(seed), F.col(column)).alias("place"), F.col(column).alias("id"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min(place("b")).alias("_first"))
    return nearest.select(F.col("a").alias("id"), F.least(place("a"), F.col("_first"))["id"].alias("to"))


def _rewrite(links: DataFrame, end: str, moves: DataFrame) -> DataFrame:
    other = "b" if end == "a" else "a"
    return links.join(moves.withColumnRenamed("id", end), end).select(F.col("to").alias(end), other)
