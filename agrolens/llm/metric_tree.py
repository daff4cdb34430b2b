"""Exact search for the largest inner products with metric trees.

With one more component, which lifts all stored vectors to the same norm, the largest inner
product is the smallest Euclidean distance, and distances obey the triangle inequality. Each
block of vectors becomes a tree of pages. Every node keeps a routing vector, the radius that
covers all below it and its distance to the parent; every entry of a leaf keeps its distance to
the routing vector. A query visits nodes in order of the smallest distance they may hold and
skips nodes and entries whose stored distances rule them out before their own is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.vectors import best_matches, block_pairs, in_blocks, usable_vectors
from agrolens.session import ship_package

#: Vectors of one tree, queries that visit it together, and entries of a leaf page.
TREE_VECTORS = 8192
QUERY_BLOCK = 1024
PAGE_ENTRIES = 256
#: Share by which computed distances may err.
ROUNDING = 1e-9


@dataclass
class Node:
    """A page: either two children or entries in order of their distance to the routing vector."""

    routing: np.ndarray
    radius: float
    to_parent: float = 0.0
    children: tuple[Node, ...] = ()
    entries: np.ndarray | None = None
    distances: np.ndarray | None = None


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Split the points at the median between two distant ones until they fit a page."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own.mean(axis=0)
    routing = own[np.argmin(_distances(own, center))]
    away = _distances(own, routing)
    if len(rows) <= PAGE_ENTRIES:
        order = np.argsort(away, kind="stable")
        return Node(routing, float(away.max()), entries=rows[order], distances=away[order])
    first = own[np.argmax(away)]
    to_first = _distances(own, first)
    order = np.argsort(to_first - _distances(own, own[np.argmax(to_first)]), kind="stable")
    children = tuple(build_tree(points, rows[part]) for part in np.array_split(order, 2))
    for child in children:
        child.to_parent = float(np.sqrt(((child.routing - routing) ** 2).sum()))
    return Node(routing, float(away.max()), children=children)


def search_tree(root: Node, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances of the ``k`` nearest points besides ``own_id``, with all that tie."""
    slack = ROUNDING * (1 + np.sqrt((query ** 2).sum()) + root.radius)
    rows, away = np.zeros(0, np.int64), np.zeros(0)
    reach = np.inf
    at_root = float(np.sqrt(((root.routing - query) ** 2).sum()))
    waiting = [(max(0.0, at_root - root.radius), 0, at_root, root)]
    count = 0
    while waiting:
        least, _, distance, node = heapq.heappop(waiting)
        if least > reach + slack:
            break
        if node.entries is None:
            for child in node.children:
                if abs(distance - child.to_parent) - child.radius > reach + slack:
                    continue
                to_child = float(np.sqrt(((child.routing - query) ** 2).sum()))
                if to_child - child.radius <= reach + slack:
                    count += 1
                    heapq.heappush(waiting, (max(0.0, to_child - child.radius), count, to_child, child))
            continue
        begin, end = np.searchsorted(node.distances, [distance - reach - slack, distance + reach + slack])
        entries = node.entries[begin:end]
        measured = _distances(points[entries], query)
        near = (measured <= reach + slack) & (ids[entries] != own_id)
        rows, away = np.concatenate([rows, entries[near]]), np.concatenate([away, measured[near]])
        if len(away) > k:
            reach = float(np.partition(away, k - 1)[k - 1])
            keep = away <= reach + slack
            rows, away = rows[keep], away[keep]
    return rows, away


def _search_blocks(ids, vectors, query_ids, queries, k: int):
    """The ``k`` largest inner products of each query within one block, ties to smaller ids."""
    norms = (vectors ** 2).sum(axis=1)
    lifted = np.c_[vectors, np.sqrt(norms.max() - norms)]
    root = build_tree(lifted)
    found = []
    for own_id, query in zip(query_ids.tolist(), queries):
        rows, _ = search_tree(root, lifted, ids, np.r_[query, 0.0], own_id, k)
        scores = vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), own_id), ids[rows[best]], scores[best].astype(np.int64)))
    return [np.concatenate(part) for part in zip(*found)]


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                           vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score for the ``k`` stored vectors, other than the
    query's own row, with the largest inner product of whole numbers floor(scale * component).

    Ties go to the smaller vec_id; a query with fewer partners gets all of them. Vectors that are
    null, empty, or hold nulls or non-finite numbers take no part. Scores are exact while they
    stay below 2 ** 53. Vectors are compared with vectors of the same width.
    """
    ship_package(vectors.sparkSession)

    def whole(table: DataFrame) -> DataFrame:
        return usable_vectors(table, id_column, vector_column, allow_zero=True).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(scale * x).cast("double")))

    pairs = block_pairs(in_blocks(whole(vectors), TREE_VECTORS), in_blocks(whole(queries), QUERY_BLOCK))
    return best_matches(pairs, partial(_search_blocks, k=k), "long", k, largest_first=True)
