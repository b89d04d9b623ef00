"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random
direction, near the median. Vectors close to a split go down both sides (spill), and
every tree splits elsewhere, so two vectors of a high cosine share a leaf of some tree
almost surely. Vectors are compared inside leaves only. Those with the wanted cosine
are linked and unite into components.

A link never leaves its component, so the links of each vector are then counted by
comparing the members of each component once. Large components are dealt out as
pairs of blocks; counts are sent on, never pairs.

The splits are fitted on ``sample`` vectors, drawn by a hash of the id; every vector is
indexed. Equal vectors are collapsed first and counted by their number. Leaves that
hold more than ``leaf`` vectors, as the sample is too small to split them, are split
further where they are compared.

Cosines are computed in double precision. Vectors that are null, zero or hold null or
non-finite components link with nothing, as do vectors without an id. A shorter vector
counts as filled up with zeros. Rows with equal id and vector count as several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import linked_components
from quayside.session import shared_dir

BLOCK = 2000  # members of a component that are compared with as many others in one task


def _matrix(vectors: list | pd.Series, size: int) -> np.ndarray:
    """Unit vectors as rows, filled up with zeros."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = np.concatenate(list(vectors)) if len(vectors) else 0
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Tree:
    """Random splits, fitted on some vectors until a node has at most ``leaf`` of them."""

    def __init__(self, rows: np.ndarray, leaf: int, spill: float, seed: int):
        random = np.random.default_rng(seed)
        self.nodes: list[tuple[np.ndarray, float, float, int, int] | None] = []

        def grow(at: np.ndarray) -> int:
            node = len(self.nodes)
            self.nodes.append(None)
            direction = random.standard_normal(rows.shape[1])
            along = rows[at] @ direction
            middle = random.uniform(0.45, 0.55)
            left_end, right_start = np.quantile(along, [middle + spill, middle - spill]) if len(at) > leaf else (0, 0)
            left, right = at[along <= left_end], at[along >= right_start]
            if len(at) > leaf and max(len(left), len(right)) < len(at):
                self.nodes[node] = (direction, left_end, right_start, grow(left), grow(right))
            return node

        grow(np.arange(len(rows)))

    def leaves(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, indices of the rows in it)."""
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if not len(at):
                continue
            if (split := self.nodes[node]) is None:
                yield node, at
                continue
            direction, left_end, right_start, left, right = split
            along = rows[at] @ direction
            waiting += [(left, at[along <= left_end]), (right, at[along >= right_start])]


def _stars(rows: np.ndarray, ids: np.ndarray, cosine: float, leaf: int, spill: float) -> pd.DataFrame:
    """Links (a, b) from every linked row to the smallest id that it is connected with."""
    label = np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    parts = Tree(rows, 4 * leaf, spill, seed=len(ids)).leaves(rows) if len(ids) > 4 * leaf else [(0, label)]
    found = []
    for _, at in parts:
        for start in range(0, len(at), BLOCK):
            a, b = np.nonzero(rows[at[start : start + BLOCK]] @ rows[at].T >= cosine)
            keep = a + start < b
            found.append(np.stack([at[a[keep] + start], at[b[keep]]]))
    a, b = np.concatenate(found, axis=1)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})


def _link_counts(size: int, cosine: float):
    """For each vector of a group the weight of the vectors that it links with."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in rows.groupby(["component", "first", "second"]):
            one, other = (part[part["block"] == part[side].iloc[0]] for side in ("first", "second"))
            left, right = _matrix(one["embedding"], size), _matrix(other["embedding"], size)
            linked = left @ right.T >= cosine
            same = part["first"].iloc[0] == part["second"].iloc[0]
            if same:
                np.fill_diagonal(linked, False)
            out.append(pd.DataFrame({"node": one["node"], "links": linked @ other["weight"].to_numpy()}))
            if not same:
                out.append(pd.DataFrame({"node": other["node"], "links": linked.T @ one["weight"].to_numpy()}))
        return pd.concat(out).astype("int64")

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, trees: int = 8, leaf: int = 500, spill: float = 0.05,
                 sample: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding)."""
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("weight"))
    classes = classes.select(F.xxhash64("smallest", "embedding").alias("node"), "smallest", "weight", "embedding").checkpoint()
    count, size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    lone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return lone
    drawn = classes.orderBy(F.xxhash64("node")).limit(sample).select("embedding").toPandas()["embedding"]
    fitted = _matrix(drawn, size)
    forest = [Tree(fitted, max(20, leaf * len(fitted) // count), spill, seed) for seed in range(trees)]
    planted = spark.sparkContext.broadcast(forest)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["embedding"].to_numpy(zero_copy_only=False), size)
            for number, tree in enumerate(planted.value):
                nodes, members = zip(*tree.leaves(matrix))
                part = batch.take(pa.array(np.concatenate(members)))
                leaf_of = np.repeat(np.array(nodes) | number << 32, [len(m) for m in members])
                yield pa.RecordBatch.from_arrays([pa.array(leaf_of), part["node"], part["embedding"]], names=["leaf", "node", "embedding"])

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        return _stars(_matrix(group["embedding"], size), group["node"].to_numpy(), cosine, leaf, spill)

    dealt = classes.select("node", "embedding").mapInArrow(leaves, "leaf long, node long, embedding array<double>")
    labels = linked_components(dealt.groupBy("leaf").applyInPandas(compared, "a long, b long")).withColumnRenamed("label", "component")

    members = classes.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = members.checkpoint()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("smallest").alias("component_id"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    split = (
        members.join(sizes.where("size > 1"), "component")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", "node", "weight", "embedding", "block", F.least("block", "other").alias("first"),
                F.greatest("block", "other").alias("second"))
    )
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (
        split.groupBy(F.pmod(F.xxhash64("component", "first", "second"), F.lit(tasks)))
        .applyInPandas(_link_counts(size, cosine), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    known = members.join(sizes.select("component", "component_id"), "component").join(links, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    found = rows.where(usable).join(known, "embedding").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return found.unionByName(lone)
