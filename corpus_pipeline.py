"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.llm.mixing import mix_sources, repetition_rates, tempered_weights
from agrolens.llm.near_duplicates import link_near_duplicates
from agrolens.llm.packing import pack_sequences, tokenized_pieces
from agrolens.llm.quality import fit_quality, score_quality
from agrolens.llm.secrets import redact_secrets
from agrolens.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labels, scores below one half."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_quality(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = cut_lineage(link_near_duplicates(docs).where("NOT kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that each source gets its target weight, in random order."""
    return mix_sources(docs, repetition_rates(docs, tempered_weights(docs)), copy_column=None).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and lay its pieces out in sequences of at most 1024 tokens."""
    return pack_sequences(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [("quality", keep_good_text), ("near duplicates", drop_near_duplicates), ("secrets", remove_secrets),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, writing each result before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
