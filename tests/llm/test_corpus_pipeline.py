"""The whole pipeline on a small table, stage by stage."""
import os

import corpus_pipeline
from agrolens.functions.plan import cut_lineage
from agrolens.llm.secrets import find_secrets


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, root))
        counts[name] = docs.count()
        if name != "packing":
            assert docs.columns == first.columns
        if name == "secrets":
            assert find_secrets(docs).where("size(secrets) > 0").isEmpty()
    assert first.count() > counts["quality"] > counts["near duplicates"] == counts["secrets"] > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
