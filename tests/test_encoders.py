"""Embedding with a sentence model. The model is made up for the test: a table of one vector per word."""

import os
import uuid
from functools import partial

import numpy as np
import pytest

from agrolens.functions.encoders import HashingEncoder, SentenceModel
from agrolens.operators import catalog

WORDS = {"[PAD]": 0, "[UNK]": 1, "rain": 2, "chuva": 3, "price": 4}
VECTORS = np.array([[9, 9, 9], [0, 0, 1], [1, 0, 0], [1, 0, 0], [0, 1, 0]], np.float32)


def message(*fields):
    """Protocol buffer bytes of (number, value) fields, the format of ONNX files."""
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    return b"".join(varint(number << 3) + varint(value) if isinstance(value, int) else
                    varint(number << 3 | 2) + varint(len(value)) + value for number, value in fields)


def tensor(name, kind, *dims):
    shape = message(*[(1, message((2, dim.encode()) if isinstance(dim, str) else (1, dim))) for dim in dims])
    return message((1, name), (2, message((1, message((1, kind), (2, shape))))))


@pytest.fixture
def folder(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel(WORDS, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    table = message((1, VECTORS.shape[0]), (1, VECTORS.shape[1]), (2, 1), (8, b"table"), (9, VECTORS.tobytes()))
    look_up = message((1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather"))
    graph = message((1, look_up), (2, b"words"), (5, table), (11, tensor(b"input_ids", 7, "n", "words")),
                    (12, tensor(b"vectors", 1, "n", "words", 3)))
    (tmp_path / "model.onnx").write_bytes(message((1, 8), (7, graph), (8, message((1, b""), (2, 13)))))
    return str(tmp_path)


class Noted(SentenceModel):
    """Leaves a file for each time that it is loaded."""

    def __init__(self, folder):
        super().__init__(folder)
        open(os.path.join(folder, f"load-{os.getpid()}-{uuid.uuid4().hex}"), "w").close()


def test_model_averages_words_and_ignores_padding(folder):
    found = SentenceModel(folder, batch=2).encode(["rain price", "", "chuva", "rain rain rain other"])
    expected = np.array([[1, 1, 0], [0, 0, 0], [1, 0, 0], [3, 0, 1]], float)
    assert np.allclose(found, expected / np.maximum(np.linalg.norm(expected, axis=1), 1)[:, None])


def test_each_worker_loads_the_model_once(spark, folder):
    texts = spark.createDataFrame([("rain",), ("price",), (None,)] * 200, "text string").repartition(12)
    rows = texts.select("text", catalog.embedding(texts.text, partial(Noted, folder)).alias("vector")).collect()
    expected = {"rain": [1, 0, 0], "price": [0, 1, 0], None: [0, 0, 0]}
    assert len(rows) == 600 and all(row.vector == expected[row.text] for row in rows)
    workers = [name.split("-")[1] for name in os.listdir(folder) if name.startswith("load-")]
    assert workers and len(workers) == len(set(workers))


def test_hashing_encoder_sees_shared_words():
    a, b, c, none = HashingEncoder().encode(["monthly rain", "Rain monthly", "price per bag", ""])
    assert a @ b > 0.6 > 0.2 > abs(a @ c) and not none.any()
