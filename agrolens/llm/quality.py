"""Text quality by compression.

Two zstandard dictionaries are built from good and from bad labelled text. A text that
compresses better with the bad one resembles bad text. The difference of its two compressed
sizes, relative to their sum, and the size it shrinks to are calibrated to a score. The same is
measured on the shape of the text, where every letter and digit is replaced by its kind: layout,
markup and repetition look alike in all languages there.

The longer a text, the better it compresses by itself and the less a dictionary matters. So every
text is measured in consecutive pieces of fixed length, each compressed alone, and counts with the
average over all of them: a text of any length is judged like a short one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.llm.calibration import Calibration, sample_of_labels
from agrolens.session import ship_package

#: Documents of each label that lend a piece of text to the dictionaries, and its length.
DICTIONARY_DOCUMENTS = 4000
PIECE_CHARS = 2000
DICTIONARY_BYTES = 32_768
#: Documents of each label on which the score is calibrated; none of them is in a dictionary.
CALIBRATION_DOCUMENTS = 8000
#: Bytes of text that are compressed at a time.
MEASURED_BYTES = 2048


#: Letters become x or X, digits 0; bytes of other letters count as small ones.
_SHAPE = bytes(ord("x") if 97 <= b <= 122 or b >= 128 else ord("X") if 65 <= b <= 90
               else ord("0") if 48 <= b <= 57 else b for b in range(256))


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the text itself where there is too little of it to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    known = zstandard.ZstdCompressionDict(content) if content else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False,
                                    write_dict_id=False).compress


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and of bad text and of their shapes, and the calibration."""

    good: bytes
    bad: bytes
    good_shape: bytes
    bad_shape: bytes
    calibration: Calibration | None = None

    def measures(self, texts: pa.Array) -> np.ndarray:
        """For each text and for its shape the relative difference of the compressed sizes, and
        the log of the share that the bad dictionary leaves. These are averages over the pieces of
        the text, in which each byte counts the same."""
        good, bad, good_shape, bad_shape = map(_compressor, (self.good, self.bad, self.good_shape, self.bad_shape))
        result = np.zeros((len(texts), 4))
        for row, text in enumerate(texts.to_pylist()):
            whole = (text or "").encode()
            sizes = []
            for begin in range(0, max(len(whole), 1), MEASURED_BYTES):
                raw = whole[begin : begin + MEASURED_BYTES]
                shape = raw.translate(_SHAPE)
                sizes.append((len(raw), len(good(raw)), len(bad(raw)), len(good_shape(shape)), len(bad_shape(shape))))
            raw, *sizes = np.array(sizes, float).T
            measures = [column for with_good, with_bad in (sizes[:2], sizes[2:]) for column in (
                (with_good - with_bad) / (with_good + with_bad + 8), np.log((with_bad + 8) / (raw + 16)))]
            result[row] = np.average(measures, axis=1, weights=np.maximum(raw, 1))
        return result

    def score(self, text: str | Column) -> Column:
        """Quality of a text column from 0 to 1; null counts as empty text."""
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(self.calibration.score(self.measures(texts)))

        return F.arrow_udf(scored, "double")(text)


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> QualityModel:
    """Learn from ``labels`` (id, label), where label 1 marks good text.

    Bounded samples of the labelled rows are used, see the constants above. Labelled ids without
    a document, and null labels, are ignored. Without labels of both kinds every text gets the
    same score.
    """
    ship_package(documents.sparkSession)
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    for_dictionary = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2)) == 0
    chosen = texts.join(sample_of_labels(labels.where(for_dictionary), DICTIONARY_DOCUMENTS, "dictionary"), "id")
    pieces = F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / PIECE_CHARS) + 1
    place = F.pmod(F.xxhash64("id", F.lit("piece")), pieces)
    chosen = chosen.select("label", F.substring("text", place * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("piece"))
    drawn = sorted((row.label, row.piece) for row in chosen.collect() if row.piece)
    good, bad = ([piece.encode() for of, piece in drawn if of == label] for label in (1, 0))
    content = [_dictionary(pieces) for pieces in (good, bad)]
    content += [_dictionary([piece.translate(_SHAPE) for piece in pieces]) for pieces in (good, bad)]
    model = QualityModel(*content)

    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(model.measures(texts).tolist(), pa.list_(pa.float64()))

    rows = (texts.join(sample_of_labels(labels.where(~for_dictionary), CALIBRATION_DOCUMENTS, "calibration"), "id")
            .select("label", F.arrow_udf(measured, "array<double>")("text").alias("measures")).toPandas())
    measures = np.array(rows.measures.tolist(), float).reshape(-1, 4)
    return QualityModel(*content, Calibration.fit(measures, rows.label.to_numpy(float)))


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text",
                  score_column: str = "quality_score") -> DataFrame:
    """Add the quality of every whole text as ``score_column``."""
    return documents.withColumn(score_column, model.score(text_column))
