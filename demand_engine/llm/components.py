"""Connected components of a link table, by repeated star contraction.

Links point from a larger node to a smaller one. In each round they first move
on to where their target itself points (large star); then all targets of a node
are linked with its smallest one (small star). Before every exchange each task
replaces its links by stars that connect the same nodes, so that copies, chains
and cycles inside a task cost nothing further. The links shrink to one star per
component in a number of rounds that grows with the logarithm of its size.

Nothing is gathered on the driver, and each round is saved in the shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.llm.texts import settle

#: Links that a task contracts at once; more come in several pieces.
TASK_LINKS = 2_000_000


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node) for the nodes that the links join, without the smallest ones themselves."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = np.flatnonzero(low != high)
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _contract(links: DataFrame) -> DataFrame:
    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stars() -> pa.RecordBatch:
            a, b = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            return pa.record_batch([pa.array(x) for x in local_stars(a, b)], ["a", "b"])

        for batch in batches:
            held.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
            size += batch.num_rows
            if size >= TASK_LINKS:
                yield stars()
                held, size = [], 0
        if held:
            yield stars()

    return links.mapInArrow(contracted, "a long, b long")


def _unfinished(links: DataFrame) -> bool:
    """Whether some node has two targets, or is itself the target of another one."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("target")),
                             F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("target"))))
    nodes = links.select(ends.alias("_")).groupBy("_.node").agg(
        F.min("_.target").alias("least"), F.max("_.target").alias("most"), F.max(F.isnull("_.target")).alias("aimed_at"))
    return not nodes.where("least is not null and (aimed_at or least != most)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (whole numbers a and b); the component is its smallest node.

    Links of a node with itself and links with a null count for nothing.
    """
    links = settle(_contract(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
                             .where("a != b")))
    while _unfinished(links):
        aims = links.groupBy("a").agg(F.min("b").alias("least"))
        links = _contract(links.join(aims.withColumnsRenamed({"a": "b", "least": "next"}), "b", "left")
                          .select("a", F.coalesce("next", "b").alias("b")))
        aims = links.groupBy("a").agg(F.min("b").alias("least"))
        links = settle(_contract(links.join(aims, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                                 .where("a != b")))
    links = links.distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
