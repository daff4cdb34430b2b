"""Connected components of an edge table, without gathering any component in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.session import ship_package

#: Edges that a task holds in memory while it shortens their paths.
BLOCK_EDGES = 1_000_000


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges from every node to the smallest id that it reaches over the given edges."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(ids))
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]
    moved = low != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], ["a", "b"])


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        size += batch.num_rows
        if size >= BLOCK_EDGES:
            yield _stars(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield _stars(*map(np.concatenate, zip(*held)))


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes that point to several others, or that point on although others point to them."""
    roles = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")),
                                           F.struct(F.col("b").alias("id"), F.lit(None).cast("long").alias("to"))))
                         .alias("r")).select("r.*")
    return (roles.groupBy("id").agg(F.min("to").alias("low"), F.max("to").alias("high"),
                                    F.max(F.col("to").isNull()).alias("is_target"))
            .where("low < high OR (low IS NOT NULL AND is_target)"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node of ``edges`` (a, b); component is the smallest id
    that the node reaches. Edges from a node to itself are ignored.

    Every task first replaces the edges it reads by direct ones to the smallest id they reach.
    Then each pass lets every node point to the smallest id among its neighbours and hands its
    other neighbours to that one, first towards larger and then towards smaller ids, until all
    nodes point to their component. The number of passes grows with the logarithm of the
    component size, and the number of edges never grows.
    """
    ship_package(edges.sparkSession)
    edges = cut_lineage(edges.where("a <> b").select("a", "b").mapInArrow(_shortened, "a long, b long"))
    while not _unfinished(edges).isEmpty():
        edges = edges.mapInArrow(_shortened, "a long, b long")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = cut_lineage(both.where("b > a").join(least, "a")
                             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = cut_lineage(
            larger.join(low, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                         .alias("e")).select("e.*").where("a <> b").distinct())
    pointed = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return cut_lineage(pointed.unionByName(pointed.select(F.col("component").alias("id"), "component")).distinct())
