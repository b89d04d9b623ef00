"""Identity clusters: records linked by shared id or equal normalized name and city.

The records form a graph whose nodes are ids. Records sharing a (name, city)
normal form are linked through a star: every id of the group is linked to the
group's smallest id, so a group of k ids adds k - 1 edges, never k^2 pairs.
The clusters are the connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import normal_text
from quayside.operators.components import connected_components


def identity_records(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every customers row and every upsert of the change feed as (id, name, city)."""
    upserts = changes.where(F.col("op") == "upsert").select(F.col("customer_id").alias("id"), "name", "city")
    return customers.select("id", "name", "city").unionByName(upserts)


def link_edges(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct ids, and star edges (id, smallest id) per name-and-city form."""
    nodes = records.select("id").where(F.col("id").isNotNull()).distinct()
    keyed = (
        records.where(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("city").isNotNull())
        .select("id", normal_text("name").alias("_n"), normal_text("city").alias("_c"))
        .distinct()
    )
    centres = keyed.groupBy("_n", "_c").agg(F.min("id").alias("_centre"))
    edges = (
        keyed.join(centres, ["_n", "_c"])
        .where(F.col("id") != F.col("_centre"))
        .select(F.col("id").alias("a"), F.col("_centre").alias("b"))
        .distinct()
    )
    return nodes, edges


def identity_clusters(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per distinct id: the cluster's smallest id and the number of distinct ids in it."""
    nodes, edges = link_edges(identity_records(customers, changes))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
