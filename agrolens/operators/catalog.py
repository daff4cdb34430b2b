"""The catalog of warehouse objects: latest descriptions, their embeddings and text search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from agrolens.functions import encoders
from agrolens.functions.cleaning import match_name
from agrolens.operators.search import quantize


def latest_entries(entries: DataFrame) -> DataFrame:
    """Latest entry per object (largest updated_at, then entry_id), blank descriptions dropped.

    One partial-then-final aggregation per object; an object's older entries are never
    gathered in one place.
    """
    latest = (entries.groupBy("object")
              .agg(F.max_by(F.struct("entry_id", "description", "updated_at"),
                            F.struct("updated_at", "entry_id")).alias("_e"))
              .select("object", "_e.entry_id", "_e.description", "_e.updated_at"))
    return latest.where(F.col("description").isNotNull()
                        & (F.regexp_replace("description", r"^\s+|\s+$", "") != ""))


def embed_column(texts: Column, factory: Callable = encoders.HashingEncoder) -> Column:
    """Embed a text column in Arrow batches with an encoder built once per worker."""
    from pyspark.sql import SparkSession

    from agrolens.session import ship_package

    ship_package(SparkSession.getActiveSession())
    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoders.load(factory)
        for s in batches:
            vecs = enc.encode([t if isinstance(t, str) else "" for t in s.tolist()])
            yield pd.Series([v.astype(np.float32) for v in vecs])

    return embed(texts)


def embedding(texts: Column, factory: Callable = encoders.HashingEncoder) -> Column:
    """Embeddings as the index stores them, with components rounded half-up to 6 places."""
    return quantize(embed_column(texts, factory)).cast("array<float>")


def build_index(entries: DataFrame, factory: Callable = encoders.HashingEncoder) -> DataFrame:
    """(id, object, description, embedding) for every object's latest non-blank entry.

    The id is a 64-bit hash of the object name, so it is stable across rebuilds.
    """
    latest = latest_entries(entries)
    return latest.select(
        F.xxhash64("object").alias("id"), "object", "description",
        embedding(F.col("description"), factory).alias("embedding"))


def wrong_width(index: DataFrame, width: int) -> DataFrame:
    return index.where(F.col("embedding").isNull() | (F.size("embedding") != width))


def keyword_search(entries: DataFrame, term: str) -> DataFrame:
    latest = latest_entries(entries)
    return (latest.where(match_name(F.col("object"), term) | match_name(F.col("description"), term))
            .select("object", "description").orderBy("object"))
