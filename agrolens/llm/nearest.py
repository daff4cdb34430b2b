"""Nearest neighbours by products of 8-bit tiles whose error is bounded.

Vectors are rounded to 8-bit steps. The product of two tiles gives approximate distances, and the
rounding errors of both sides bound how far off they are. Only pairs that may still be among the
nearest are measured again in double precision.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from agrolens.llm.vectors import best_matches, block_pairs, in_blocks, usable_vectors
from agrolens.session import ship_package

#: Stored vectors and queries of one tile.
TILE_VECTORS = 8192
TILE_QUERIES = 512


def quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of each vector, the size of its step, and the norm of its rounding error."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / step).astype(np.int8)
    return codes, step, np.sqrt(((vectors - codes * step) ** 2).sum(axis=1))


def _search_tiles(ids, vectors, query_ids, queries, k: int):
    """The ``k`` nearest vectors of each query within one tile, ties to smaller ids."""
    codes, step, error = quantized(vectors)
    query_codes, query_step, query_error = quantized(queries)
    # Products of 8-bit steps stay exact in single precision up to about a thousand components.
    kind = np.float32 if vectors.shape[1] <= 1000 else np.float64
    product = (query_codes.astype(kind) @ codes.astype(kind).T).astype(np.float64) * query_step * step.T
    lengths = ((codes * step) ** 2).sum(axis=1), ((query_codes * query_step) ** 2).sum(axis=1)
    rounded = np.sqrt(np.maximum(lengths[1][:, None] + lengths[0] - 2 * product, 0))
    off = (query_error[:, None] + error) * (1 + 1e-9) + 1e-7 * np.sqrt(lengths[1][:, None] + lengths[0])
    rounded[query_ids[:, None] == ids] = np.inf
    most = rounded + off
    reach = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else np.full(len(queries), np.inf)
    found = []
    for row, own_id in enumerate(query_ids.tolist()):
        open_at = np.flatnonzero((rounded[row] - off[row] <= reach[row]) & (ids != own_id))
        distance = np.sqrt(((vectors[open_at] - queries[row]) ** 2).sum(axis=1))
        best = np.lexsort((ids[open_at], distance))[:k]
        found.append((np.full(len(best), own_id), ids[open_at[best]], distance[best]))
    return [np.concatenate(part) for part in zip(*found)]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score, the Euclidean distance, for the ``k`` stored
    vectors nearest to each query other than its own row.

    Ties go to the smaller vec_id; a query with fewer partners gets all of them. Vectors that are
    null, empty or zero, or hold nulls or non-finite numbers take no part. The error bounds let no
    neighbour escape, so the result is exact. Vectors are compared with vectors of the same width.
    """
    ship_package(vectors.sparkSession)
    stored, asked = (usable_vectors(table, id_column, vector_column, allow_zero=False) for table in (vectors, queries))
    pairs = block_pairs(in_blocks(stored, TILE_VECTORS), in_blocks(asked, TILE_QUERIES))
    return best_matches(pairs, partial(_search_tiles, k=k), "double", k, largest_first=False)
