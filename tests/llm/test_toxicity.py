"""The spelling models against a plain version that counts every sequence in dictionaries."""

import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrolens.llm import toxicity
from agrolens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def plain_differences(counted, wanted):
    """Interpolated Kneser-Ney, sequence by sequence (``counted``: word, ordinary, toxic)."""
    counts = defaultdict(lambda: [0, 0])
    for word, *seen in counted:
        raw = b"\x02" + word + b"\x03"
        for end in range(2, len(raw) + 1):
            for size in range(1, min(end, 7) + 1):
                for kind in (0, 1):
                    counts[raw[end - size : end]][kind] += seen[kind]
    counts = {s: c for s, c in counts.items() if sum(c) >= toxicity.LEAST_DOCUMENTS}
    continued, members = Counter(s[1:] for s in counts if len(s) > 1), defaultdict(list)
    for s in counts:
        members[s[:-1], len(s)].append(s)

    def likelihood(s, seen, below):
        group = [seen(m) for m in members[s[:-1], len(s)]]
        if not sum(group):
            return below
        return (max(seen(s) - 0.75, 0) + 0.75 * sum(g > 0 for g in group) * below) / sum(group)

    def shared(s):
        return likelihood(s, lambda m: max(continued[m], 1), shared(s[1:])) if s in counts else 1 / 256

    def difference(s):
        while s and s not in counts:
            s = s[1:]
        if len(s) < 3 and not s.startswith(b"\x02"):
            return 0.0
        ordinary, toxic = (likelihood(s, lambda m, k=k: counts[m][k], shared(s[1:])) for k in (0, 1))
        value = math.log(toxic / ordinary)
        return value if abs(value) >= toxicity.TELLING_BYTE else 0.0

    result = {}
    for word in wanted:
        raw = b"\x02" + word + b"\x03"
        result[word] = sum(difference(raw[max(0, end - 7) : end]) for end in range(2, len(raw) + 1))
    return result


@pytest.mark.parametrize("block_rows", [1 << 19, 50])
def test_word_differences_match_plain_counting(spark, monkeypatch, block_rows):
    draw = random.Random(3)
    spelled = lambda: "".join(draw.choice("abcé") for _ in range(draw.randrange(1, 12))).encode()
    counted = [(word, draw.randrange(4), draw.randrange(3)) for word in {spelled() for _ in range(400)}]
    wanted = sorted({spelled() for _ in range(200)} | {counted[0][0], b"zz"})
    monkeypatch.setattr(toxicity, "TELLING", 1e-9)
    monkeypatch.setattr(toxicity, "BLOCK_ROWS", block_rows)
    toxicity.ship_package(spark)
    if block_rows < 100:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    words = spark.createDataFrame(counted, "word binary, ordinary long, toxic long")
    model = ToxicityModel.of_words(words)
    texts = spark.createDataFrame([(b" ".join(wanted[k::7]),) for k in range(7)], "text binary")
    names = texts.select(F.explode(F.split(F.col("text").cast("string"), " ")).alias("name"))
    found = names.withColumn("word", F.xxhash64(F.col("name").cast("binary"))).join(model.telling_words(texts), "word")
    expected = plain_differences(counted, wanted)
    try:
        values = {r.name.encode(): r.difference for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(values) > 50
    assert values == {word: pytest.approx(value, abs=1e-9) for word, value in expected.items() if abs(value) > 1e-9}


def test_long_repeated_and_empty_tables(spark):
    # Made up: "zzqx" words stand for what the labels mark.
    draw = random.Random(4)
    plain = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    rows = [(k, plain(60) + (" zzqxo ZZQXA" if k % 2 else "")) for k in range(200)]
    long = plain(60_000)
    table = spark.createDataFrame([*rows, (300, long), (301, long + " zzqxo zzqxa"), (302, rows[1][1]), (302, rows[1][1])],
                                  "doc_id long, text string")
    model = fit_toxicity(table, spark.createDataFrame([(k, k % 2) for k in range(150)], "id long, label int"))
    found = [(r.doc_id, r.toxicity_score) for r in score_toxicity(table, model).collect()]
    assert len(found) == 204 and len({s for i, s in found if i in (1, 302)}) == 1
    assert dict(found)[301] > dict(found)[300]
    assert score_toxicity(table.where("false"), model).collect() == []


def test_many_new_words_of_a_batch_are_spelled_in_parts(monkeypatch):
    monkeypatch.setattr(toxicity, "SPELLED_WORDS", 100)
    every_spelling = SimpleNamespace(value=np.full(1 << toxicity.MAP_BITS - 6, np.iinfo(np.uint64).max, np.uint64))
    texts = [b" ".join(b"word%d" % n for n in range(start, start + 500)) for start in (0, 250)]
    parts = list(toxicity._new_words(every_spelling)(iter([pa.record_batch([pa.array(texts)], ["text"])])))
    assert max(part.num_rows for part in parts) == 100
    assert sorted(word for part in parts for word in part.column(0).to_pylist()) == sorted(b"word%d" % n for n in range(750))
