"""Helpers for searches that compare a table of query vectors with all stored vectors.

Both sides are packed into rows that hold a block of vectors each. A pair of blocks meets in an
ordinary join on the number of the stored block, so the work is dealt to all executors and no
side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, allow_zero: bool) -> DataFrame:
    """(id, vector as doubles) without null ids and vectors that are null, empty, or hold nulls or
    non-finite numbers; all-zero vectors stay only if ``allow_zero``."""
    wide = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & finite
    return wide.where(usable if allow_zero else usable & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows; all must have the same width."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(table: pa.Table) -> pa.Table:
    table = table.combine_chunks().sort_by("id")
    values = matrix(table.column("vector").chunk(0)) if len(table) else np.zeros((0, 0))
    return pa.table({"block": table.column("block").slice(0, 1), "width": pa.array([values.shape[1]], pa.int32()),
                     "ids": [table.column("id").to_numpy().tobytes()], "values": [values.tobytes()]})


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (id, vector) into rows of about ``rows`` vectors: block, width, ids, values. Vectors of
    different width never share a block."""
    blocks = max(1, -(-vectors.count() // rows))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return cut_lineage(dealt.groupBy("block", F.size("vector")).applyInArrow(
        _packed, "block long, width int, ids binary, values binary"))


def unpacked(row: dict, name: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed row."""
    return (np.frombuffer(row[f"{name}ids"], np.int64),
            np.frombuffer(row[f"{name}values"], np.float64).reshape(-1, row["width"]))


def block_pairs(stored: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of queries with every stored block of the same width."""
    numbers = stored.select("width", F.col("block").alias("with_block")).distinct()
    asked = queries.select("width", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    dealt = asked.join(numbers, "width").withColumnRenamed("with_block", "block")
    # A pair takes long for its size. Without a number Spark would put many into one task.
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.repartition(tasks, "block", "width").join(dealt, ["block", "width"])


def _candidates(batches: Iterator[pa.RecordBatch], search) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            query, found, score = search(*unpacked(row), *unpacked(row, "query_"))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(score)],
                                             ["query_id", "vec_id", "score"])


def best_matches(pairs: DataFrame, search, score_type: str, k: int, largest_first: bool) -> DataFrame:
    """Run ``search(ids, vectors, query_ids, query_vectors)`` on every pair of blocks and keep the
    ``k`` best rows of each query, ties to the smaller vec_id."""
    found = pairs.mapInArrow(partial(_candidates, search=search), f"query_id long, vec_id long, score {score_type}")
    score = F.col("score").desc() if largest_first else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
