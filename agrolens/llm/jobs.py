"""Jobs that run the corpus operators over the stored tables below one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.calibration import held_out
from agrolens.llm.html_text import extract_text
from agrolens.llm.licenses import find_licenses
from agrolens.llm.metric_tree import largest_inner_products
from agrolens.llm.mixing import mix_sources, repetition_rates, tempered_weights
from agrolens.llm.near_duplicates import link_near_duplicates
from agrolens.llm.nearest import nearest_vectors
from agrolens.llm.packing import pack_sequences, tokenized_pieces
from agrolens.llm.phrases import find_collocations
from agrolens.llm.quality import fit_quality, score_quality
from agrolens.llm.runs import find_runs
from agrolens.llm.secrets import find_secrets
from agrolens.llm.simhash import link_by_fingerprint
from agrolens.llm.toxicity import fit_toxicity, score_toxicity
from agrolens.sources.tables import table_path


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share 80 % of their runs of four words and keep one of each group."""
    return link_near_duplicates(spark.read.parquet(table_path(root, "documents")), shingle_words=4)


def _scored(documents: DataFrame, score: str, threshold: float) -> DataFrame:
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), F.col(score).alias("score"),
                            (F.col(score) >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document, having learnt from the labels that are not held out."""
    documents, labels = _labelled(spark, root, "quality")
    return _scored(score_quality(documents, fit_quality(documents, labels)), "quality_score", 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document, having learnt from the labels that are not held out."""
    documents, labels = _labelled(spark, root, "toxic")
    return _scored(score_toxicity(documents, fit_toxicity(documents, labels)), "toxicity_score", 0.7)


def _labelled(spark: SparkSession, root: str, label: str) -> tuple[DataFrame, DataFrame]:
    documents = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out("doc_id"))
    return documents, labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest whole-number inner product."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return largest_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding its 10 nearest neighbours."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Locate the secrets of every document; spans read kind:start:end in code points."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that small sources weigh more than their share of the rows."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return mix_sources(documents, repetition_rates(documents, tempered_weights(documents)))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most 1024 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_sequences(tokenized_pieces(spark.read.parquet(table_path(root, "documents")), tokenizer))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(spark.read.parquet(table_path(root, "pages"))).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """List every paragraph of all documents that declares a licence."""
    return find_licenses(spark.read.parquet(table_path(root, "documents")))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints of four-word shingles differ in at most four bits."""
    return link_by_fingerprint(spark.read.parquet(table_path(root, "documents")), shingle_words=4, distance=4)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """List the strongest phrases of two and three words in each language."""
    return find_collocations(spark.read.parquet(table_path(root, "documents")))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Summarise the runs of repeated words of every document (doc_id, text): their number, the one with
    the most periods, and digests of all runs and of the text without their repetitions."""
    longer = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    most = F.array_sort("runs", lambda a, b: F.when(longer(a, b) != 0, -F.signum(longer(a, b)).cast("int"))
                        .otherwise(F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"])
                                            .otherwise(a["period"] - b["period"])).cast("int")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(documents).withColumn("most", F.get(most, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
