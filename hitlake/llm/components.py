"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.llm.rows import mapped

#: Edges that a task takes in before it joins them to the stars it has.
CHUNK = 1 << 18
#: A graph of up to so many edges (16 MB) is finished by one task; turns over many partitions would take far longer.
SMALL = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of edges (a, b) that is not the least of its component, and that least one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[x] != label[y]).any():
        least = np.minimum(label[x], label[y])
        np.minimum.at(label, label[x], least)
        np.minimum.at(label, label[y], least)
        while (label != label[label]).any():
            label = label[label]
    rest = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[rest], nodes[label[rest]]


def _starred(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the same nodes; those of a partition form stars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, new, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
        for batch in batches:
            new.append([column.to_numpy() for column in batch.columns])
            waiting += len(batch)
            if waiting >= max(CHUNK, len(a)):
                a, b = stars(*map(np.concatenate, zip((a, b), *new, strict=True)))
                new, waiting = [], 0
        if new:
            a, b = stars(*map(np.concatenate, zip((a, b), *new, strict=True)))
        for at in range(0, len(a), CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array(a[at : at + CHUNK]), pa.array(b[at : at + CHUNK])], ["a", "b"])

    return mapped(edges, run, "a bigint, b bigint")


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """For edges (a, b) with every a's neighbours b: each a with its least neighbour or itself."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each a of edges (a, b) has one b, which is no a itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 AND up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for each node of edges (a, b); a component is named by its least node.

    Each task first makes stars of the edges it has, which leaves few. If they are more than
    SMALL, each node in turn links its larger neighbours, then its smaller ones, to the least
    node it knows, until every component is a star or few edges are left. Each turn is written
    to the checkpoint folder. Loops are ignored, so a node with no other edge has no row.
    """
    edges = _starred(edges.select(F.greatest("a", "b").cast("bigint").alias("a"), F.least("a", "b").cast("bigint").alias("b")).where("a > b")).checkpoint()
    while (left := edges.count()) > SMALL and not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_linked_to_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = large.join(_linked_to_least(large), "a").select("a", "b", "least")
        edges = _starred(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))).where("a > b").distinct()).checkpoint()
    if left <= SMALL:
        edges = _starred(edges.coalesce(1)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
