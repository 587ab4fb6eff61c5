"""Connected components of an edge list.

Every round first replaces the edges that a task sees by a spanning forest of
them (each node beside the smallest node of its group), before and after a
shuffle by node. Trees that still overlap between tasks are then joined by one
large-star and one small-star step (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014), so
the number of rounds grows with the logarithm of the component sizes, not with
their diameter. A round is written out before the next, so a lost executor
replays one round, not the whole loop. Tasks hold a bounded number of edges.

Node ids are ``bigint``; a component is named by its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_segments.operators.lineage import cut

#: Edges that a task joins into trees at a time.
CHUNK = 2_000_000


def spanning_forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that isn't the smallest of its component, beside that one."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u) :]
    root = np.arange(len(nodes))
    while True:
        differ = root[a] != root[b]
        if not differ.any():
            break
        a, b = a[differ], b[differ]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.maximum(root[a], root[b]), low)
        while (root[root] != root).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def _forests(edges: DataFrame, chunk: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        us, vs, held = [], [], 0

        def joined() -> pa.RecordBatch:
            pair = spanning_forest(np.concatenate(us), np.concatenate(vs))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in pair], names=["u", "v"])

        for batch in batches:
            us.append(batch.column(0).to_numpy())
            vs.append(batch.column(1).to_numpy())
            held += batch.num_rows
            if held >= chunk:
                tree = joined()
                us, vs, held = [], [], 0
                if tree.num_rows > chunk // 2:
                    yield tree
                else:
                    us, vs, held = [tree.column(0).to_numpy()], [tree.column(1).to_numpy()], tree.num_rows
        if held:
            yield joined()

    return edges.mapInArrow(run, "u bigint, v bigint")


def _sym(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least(F.col("u"), F.col("m")).alias("m"))
    return sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # After a large star every edge leads from a node to a smaller one.
    m = edges.groupBy("u").agg(F.min("v").alias("m"))
    star = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return star.unionByName(own).where(F.col("u") != F.col("v"))


def _settled(edges: DataFrame) -> bool:
    """Does every node have one root, and no root another?"""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("root"))
    )
    ends = ends.groupBy("node").agg(F.sum("child").alias("child"), F.max("root").alias("root"))
    return ends.where(F.col("child") + F.col("root") > 1).isEmpty()


def components(edges: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Map every node with an edge to another (columns ``u``, ``v``) to the
    smallest node of its component: columns ``node``, ``component``."""

    def contracted(e: DataFrame) -> DataFrame:
        return cut(_forests(_forests(e, chunk).repartition("u"), chunk))

    e = contracted(edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where(F.col("u") != F.col("v")))
    while not _settled(e):
        e = contracted(_small_star(_large_star(e)))
    roots = e.select(F.col("v").alias("node")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
