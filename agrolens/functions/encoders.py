"""Text encoders for catalog search.

An encoder turns a list of texts into a ``(n, width)`` float array. The service's
sentence-embedding model is not shipped with this package, so the default is a
deterministic feature-hashing encoder: word unigrams and bigrams and character trigrams
of the lower-cased text are hashed into ``width`` signed buckets and the vector is
L2-normalised. It captures shared vocabulary, not meaning. Any object with the same
``encode`` method and a ``width`` attribute can replace it. :class:`SentenceModel` is one that runs
a sentence model from a folder that all executors can read.
"""

from __future__ import annotations

import os
import re

import numpy as np
import xxhash

WIDTH = 384
_WORD = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    name = "hashing"

    def __init__(self, width: int = WIDTH, seed: int = 0):
        self.width = int(width)
        self.seed = int(seed)

    def _features(self, text: str) -> list[str]:
        words = _WORD.findall(text.lower())
        feats = [f"w:{w}" for w in words] + [f"b:{a} {b}" for a, b in zip(words, words[1:])]
        for w in words:
            padded = f" {w} "
            feats.extend(f"c:{padded[i:i + 3]}" for i in range(len(padded) - 2))
        return feats

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width), dtype=np.float64)
        for row, text in enumerate(texts):
            if not text:
                continue
            for f in self._features(text):
                h = xxhash.xxh64_intdigest(f, seed=self.seed)
                out[row, h % self.width] += 1.0 if (h >> 63) & 1 else -1.0
            norm = np.linalg.norm(out[row])
            if norm > 0:
                out[row] /= norm
        return out


class SentenceModel:
    """A sentence transformer exported to ONNX, as multilingual ones are published.

    ``folder`` holds ``tokenizer.json`` and ``model.onnx``, whose first output has a vector for each token.
    A text's embedding is the mean of these, normalised; texts are cut at ``max_tokens``, as the models
    are trained. Pass ``functools.partial(SentenceModel, folder)`` where a job takes a factory.
    """

    name = "sentence-model"

    def __init__(self, folder: str, max_tokens: int = 256, batch: int = 32):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark already runs one task for each core
        self.session = onnxruntime.InferenceSession(os.path.join(folder, "model.onnx"), options,
                                                    providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.enable_padding()
        self.inputs = [value.name for value in self.session.get_inputs()]
        self.batch = batch
        self.width = int(self.session.get_outputs()[0].shape[-1])

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width), dtype=np.float64)
        # Texts of similar length share a batch, which keeps the padding short.
        order = sorted((row for row, text in enumerate(texts) if text), key=lambda row: len(texts[row]))
        for begin in range(0, len(order), self.batch):
            rows = order[begin : begin + self.batch]
            encoded = self.tokenizer.encode_batch([texts[row] for row in rows])
            mask = np.array([e.attention_mask for e in encoded], np.int64)
            given = {"input_ids": np.array([e.ids for e in encoded], np.int64), "attention_mask": mask,
                     "token_type_ids": np.array([e.type_ids for e in encoded], np.int64)}
            vectors = self.session.run(None, {name: given[name] for name in self.inputs})[0]
            means = (vectors * mask[:, :, None]).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)[:, None]
            out[rows] = means / np.maximum(np.linalg.norm(means, axis=1), 1e-12)[:, None]
        return out


_LOADED: dict = {}


def load(factory) -> object:
    """Build the encoder once per Python worker and reuse it for every batch."""
    key = repr(factory)
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]
