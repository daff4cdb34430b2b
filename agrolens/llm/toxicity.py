"""Toxicity by class-conditional Kneser-Ney models of how words are spelled.

Toxic expressions are few and inflected, so the models are over the bytes of a word: each byte
is predicted from the up to six before it, once as toxic and once as ordinary documents spell
their words. Both models fall back to the same counts of contexts, so what neither has seen often
speaks for neither. A document is judged by the words whose toxic and ordinary log-likelihoods
differ most, and by the mean and the cubic mean of these differences over its distinct words, which
do not depend on its length. The cubic mean rises with many words that are each slightly telling.

The model is a table of byte sequences and grows with the labelled words. A byte's likelihood
depends only on counts of the same two bytes before it, so Spark deals spellings by these two bytes,
and each task works through them in blocks. Neither texts nor their full vocabulary are shuffled: bit
maps of fixed size tell which spellings and words may matter, and only those are joined to the
exact values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.llm.calibration import Calibration, sample_of_labels
from agrolens.llm.words import mix
from agrolens.session import ship_package

#: Longest sequence of bytes that the models know, documents it must occur in, and discount.
SEQUENCE_BYTES = 7
LEAST_DOCUMENTS = 3
DISCOUNT = 0.75
#: Share of labelled rows kept for calibration, and how many of them for each label.
CALIBRATION_PART = 5
CALIBRATION_DOCUMENTS = 10_000
#: A byte and a word matter from these log-likelihood differences on; the words with the largest
#: differences are measures of their own.
TELLING_BYTE = 0.7
TELLING = 1.0
TOP_WORDS = 3
MEASURES = TOP_WORDS + 2
#: Bits of the maps of telling sequences and words (8 MB each), spellings worked on together, words remembered by a worker.
MAP_BITS = 26
BLOCK_ROWS = 1 << 19
REMEMBERED_WORDS = 400_000
#: Words of the texts spelled at a time, however many a batch of texts brings.
SPELLED_WORDS = 10_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_LENGTH_BITS = 56


def _low_bytes(n: int) -> int:
    return (1 << 8 * n) - 1


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the words, and a mark after each: the number of its word, and the up to
    seven bytes that end there, a mark before the word included, with their number on top."""
    raw = [b"\x02" + word + b"\x03" for word in words]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ending = data.copy()
    for k in range(1, SEQUENCE_BYTES):
        ending[k:] |= np.where(place[k:] >= k, data[:-k] << 8 * k, 0)
    ending |= np.minimum(place + 1, SEQUENCE_BYTES) << _LENGTH_BITS
    return np.repeat(np.arange(len(raw)), lengths)[place > 0], ending[place > 0]


def _spelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the spellings in a table of labelled words (word, ordinary, toxic)."""
    for batch in batches:
        number, endings = spell(batch.column("word").to_pylist())
        values, group = np.unique(endings, return_inverse=True)
        counts = [np.bincount(group, batch.column(c).to_numpy()[number], len(values)).astype(np.int64)
                  for c in ("ordinary", "toxic")]
        yield pa.RecordBatch.from_arrays([pa.array(values), *map(pa.array, counts)], ["ending", "ordinary", "toxic"])


def _slots(endings: np.ndarray) -> np.ndarray:
    return (mix(endings.view(np.uint64)) & np.uint64((1 << MAP_BITS) - 1)).view(np.int64)


def _telling_places(endings: np.ndarray, telling_map: np.ndarray) -> np.ndarray:
    """Whether any end of each spelling, of two bytes or more, is in the map."""
    found, length = np.zeros(len(endings), bool), endings >> _LENGTH_BITS
    for size in range(2, SEQUENCE_BYTES + 1):
        slot = _slots((endings & _low_bytes(size)) | size << _LENGTH_BITS)
        found |= (length >= size) & ((telling_map[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0)
    return found


def _spelled_words(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The spellings that may matter of words whose difference is wanted, with the hash of their word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, endings = spell(batch.column("word").to_pylist())
            kept = _telling_places(endings, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("hash").to_numpy()[number[kept]]),
                                              pa.array(endings[kept]), pa.array(np.zeros(kept.sum()))],
                                             ["word", "ending", "difference"])

    return run


@dataclass(frozen=True)
class Level:
    """All known sequences of one length, in order, with what the models say of their last byte."""

    sequences: np.ndarray
    difference: np.ndarray
    shared: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted sequence is, and whether it is known."""
        if not len(self.sequences):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.sequences, wanted), len(self.sequences) - 1)
        return at, self.sequences[at] == wanted


def kneser_ney_level(sequences: np.ndarray, counts: tuple[np.ndarray, np.ndarray], continued: np.ndarray,
                     size: int, shorter: Level | None) -> Level:
    """Interpolate the sequences of ``size`` bytes with the ``shorter`` ones.

    ``counts`` are those in ordinary and toxic words; ``continued`` tells how many known longer
    sequences end in each, which is what the model shared by both classes counts.
    """
    below = np.full(len(sequences), 1 / 256)
    if shorter is not None:
        at, known = shorter.find(sequences & _low_bytes(size - 1))
        below[known] = shorter.shared[at[known]]
    context = np.unique(sequences >> 8, return_inverse=True)[1]

    def likelihood(seen: np.ndarray) -> np.ndarray:
        total, kinds = np.bincount(context, seen)[context], np.bincount(context, seen > 0)[context]
        return np.where(total > 0, (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * below) / np.maximum(total, 1), below)

    ordinary, toxic = map(likelihood, counts)
    return Level(sequences, np.log(toxic / ordinary), likelihood(np.maximum(continued, 1)))


def _grouped(sequences: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum up equal sequences and keep those that occur often enough."""
    values, group = np.unique(sequences, return_inverse=True)
    sums = [np.bincount(group, c, len(values)) for c in counts]
    kept = sums[0] + sums[1] >= LEAST_DOCUMENTS
    return values[kept], [s[kept] for s in sums]


def longer_levels(endings: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, shorter: list[Level]) -> list[Level]:
    """Models of three bytes and more. ``endings`` are all counted spellings with the same two bytes
    before the last; ``shorter`` are the models of one and two bytes."""
    length, known = endings >> _LENGTH_BITS, []
    for size in range(3, SEQUENCE_BYTES + 1):
        able = length >= size
        known.append(_grouped(endings[able] & _low_bytes(size), [ordinary[able], toxic[able]]))
    levels = list(shorter)
    for size, (sequences, counts) in enumerate(known, 3):
        continued = np.zeros(len(sequences))
        if size < SEQUENCE_BYTES and len(sequences):
            ends, n = np.unique(known[size - 2][0] & _low_bytes(size), return_counts=True)
            continued[np.searchsorted(sequences, ends)] = n
        levels.append(kneser_ney_level(sequences, counts, continued, size, levels[-1]))
    return levels[2:]


def _in_blocks(columns: list[str], solve: Callable[[np.ndarray], pa.RecordBatch],
               block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that solves rows sorted by the two bytes before the last of ``ending``, the first of the
    ``columns``, in blocks that end where these bytes change."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            part = np.stack([batch.column(c).to_numpy().view(np.int64) for c in columns])
            if rows > block_rows:
                context = (part[0] >> 8) & 0xFFFF
                changes = np.flatnonzero(context != (waiting[-1][0, -1] >> 8) & 0xFFFF)
                if len(changes):
                    yield solve(np.concatenate([*waiting, part[:, : changes[0]]], axis=1))
                    waiting, rows, part = [], 0, part[:, changes[0] :]
            waiting.append(part)
            rows += part.shape[1]
        if rows:
            yield solve(np.concatenate(waiting, axis=1))

    return run


def _known_sequences(shorter: list[Level]) -> Callable[[np.ndarray], pa.RecordBatch]:
    def solve(rows: np.ndarray) -> pa.RecordBatch:
        levels = longer_levels(*rows, shorter)
        # First letters have only the mark before them.
        first = (shorter[1].sequences >> 8 == 2) & bool(np.any((rows[0] >> 8) & 0xFFFF == 2))
        endings = np.concatenate([shorter[1].sequences[first] | 2 << _LENGTH_BITS,
                                  *[level.sequences | size << _LENGTH_BITS for size, level in enumerate(levels, 3)]])
        values = np.concatenate([shorter[1].difference[first], *[level.difference for level in levels]])
        return pa.RecordBatch.from_arrays([pa.array(endings), pa.array(values),
                                           pa.array(_slots(endings))], ["ending", "difference", "slot"])

    return solve


def _word_differences(rows: np.ndarray) -> pa.RecordBatch:
    """Sum the differences of wanted spellings by word, each judged by its longest known end."""
    ending, word, difference, known = rows
    known, difference = known > 0, difference.view(np.float64)
    order = np.argsort(ending[known])
    sequences, values = ending[known][order], difference[known][order]
    wanted = ending[~known]
    result, length = np.zeros(len(wanted)), wanted >> _LENGTH_BITS
    for size in range(2, SEQUENCE_BYTES + 1) if len(sequences) else ():  # longer ends replace shorter ones
        end = (wanted & _low_bytes(size)) | size << _LENGTH_BITS
        at = np.minimum(np.searchsorted(sequences, end), len(sequences) - 1)
        hit = (sequences[at] == end) & (length >= size)
        result[hit] = values[at[hit]]
    result[np.abs(result) < TELLING_BYTE] = 0
    words, group = np.unique(word[~known][result != 0], return_inverse=True)
    sums = np.bincount(group, result[result != 0], len(words)).astype(float)  # of nothing, it gives integers
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(sums)], ["word", "difference"])


def _new_words(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of the texts with a spelling that may matter, rarely more than once from a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            if len(seen) > REMEMBERED_WORDS:
                seen.clear()
            new: set[bytes] = set()
            for text in batch.column(0):
                new.update(set(text.as_py().split()) - seen)
            seen |= new
            words = list(new)
            for begin in range(0, len(words), SPELLED_WORDS):
                part = words[begin : begin + SPELLED_WORDS]
                number, endings = spell(part)
                kept = np.unique(number[_telling_places(endings, shared.value)])
                yield pa.RecordBatch.from_arrays([pa.array([part[i] for i in kept], pa.binary())], ["word"])

    return run


def _bit_map(slots: DataFrame) -> np.ndarray:
    """Map of the given places (slot); the driver gets at most 2^20 rows, however many there are."""
    bits = (slots.groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow())
    result = np.zeros(1 << MAP_BITS - 6, np.uint64)
    result[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return result


def _maybe_telling(shared) -> Callable[[pa.Array], pa.Array]:
    """For each text its number of distinct words, followed by the hashes of those in the map."""
    known: dict[bytes, int | None] = {}

    def look_up(word: bytes) -> int | None:
        value = xxhash.xxh64_intdigest(word, 42)
        slot = value & ((1 << MAP_BITS) - 1)
        found = int(shared.value[slot >> 6]) >> (slot & 63) & 1
        return (value - (1 << 64) if value >> 63 else value) if found else None

    def find(texts: pa.Array) -> pa.Array:
        result = []
        for text in texts:
            words = set(text.as_py().split())
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            known.update((word, look_up(word)) for word in words if word not in known)
            result.append([len(words), *(h for h in map(known.__getitem__, words) if h is not None)])
        return pa.array(result, pa.list_(pa.int64()))

    return find


def _by_context(rows: DataFrame) -> DataFrame:
    before = F.shiftright("ending", 8).bitwiseAND(F.lit(0xFFFF))
    return rows.repartition(before).sortWithinPartitions(before)


@dataclass(frozen=True)
class ToxicityModel:
    """Table of known byte sequences (ending, difference, slot), the map of the telling ones as a
    Spark broadcast, and the calibration of a document's measures."""

    sequences: DataFrame
    telling_map: object
    calibration: Calibration | None = None

    @staticmethod
    def of_words(words: DataFrame) -> ToxicityModel:
        """Model of labelled words (word, ordinary, toxic), still without a calibration."""
        counts = words.mapInArrow(_spelled_counts, "ending long, ordinary long, toxic long")
        task = _in_blocks(["ending", "ordinary", "toxic"], _known_sequences(_short_levels(counts)), BLOCK_ROWS)
        sequences = cut_lineage(_by_context(counts).mapInArrow(task, "ending long, difference double, slot long"))
        telling = _bit_map(sequences.where(F.abs("difference") >= TELLING_BYTE))
        return ToxicityModel(sequences, words.sparkSession.sparkContext.broadcast(telling))

    def telling_words(self, texts: DataFrame) -> DataFrame:
        """(word, difference) of the telling words in ``texts`` (text as binary), by their hash."""
        wanted = (texts.mapInArrow(_new_words(self.telling_map), "word binary").distinct()
                  .select("word", F.xxhash64("word").alias("hash"))
                  .mapInArrow(_spelled_words(self.telling_map), "word long, ending long, difference double"))
        known = self.sequences.select(F.lit(0).cast("long").alias("word"), "ending", "difference", F.lit(1).cast("long").alias("known"))
        dealt = _by_context(known.unionByName(wanted.withColumn("known", F.lit(0).cast("long"))))
        task = _in_blocks(["ending", "word", "difference", "known"], _word_differences, BLOCK_ROWS)
        return (dealt.mapInArrow(task, "word long, difference double")
                .groupBy("word").agg(F.sum("difference").alias("difference"))
                .where(F.abs("difference") >= TELLING))

    def measures(self, texts: DataFrame) -> DataFrame:
        """Add ``measures`` to ``texts`` (key, text as binary), which has one row for each key or
        equal rows. Texts without telling words are left out."""
        spark = texts.sparkSession
        telling = cut_lineage(self.telling_words(texts.select("text")))
        telling_map = _bit_map(telling.select(F.col("word").bitwiseAND(F.lit((1 << MAP_BITS) - 1)).alias("slot")))
        found = F.arrow_udf(_maybe_telling(spark.sparkContext.broadcast(telling_map)), "array<long>")
        # Equal texts are told apart by their row until each is measured, so that words are shuffled less often.
        words = (texts.select("key", F.monotonically_increasing_id().alias("row"), found("text").alias("found"))
                 .select("key", "row", F.col("found")[0].alias("n"),
                         F.explode(F.slice("found", 2, F.size("found"))).alias("word")))
        largest = F.slice(F.sort_array(F.collect_list(F.greatest("difference", F.lit(0.0))), asc=False), 1, TOP_WORDS)
        return (words.join(telling, "word").groupBy("key", "row")
                .agg(largest.alias("top"), (F.sum("difference") / F.first("n")).alias("mean"),
                     F.cbrt(F.sum(F.pow(F.greatest("difference", F.lit(0.0)), F.lit(3.0))) / F.first("n")).alias("cubic"))
                .select("key", F.array(*[F.coalesce(F.get("top", F.lit(i)), F.lit(0.0)) for i in range(TOP_WORDS)],
                                       "cubic", "mean").alias("measures"))
                .groupBy("key").agg(F.first("measures").alias("measures")))


def _keyed(text_column: str) -> list:
    """A key that only equal texts share, and the lower-cased text as bytes."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return [F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length")).alias("key"),
            F.lower(text).cast("binary").alias("text")]


def _short_levels(spelled: DataFrame) -> list[Level]:
    """Models of one and two bytes, from at most 65,536 rows."""
    last = lambda n: F.col("ending").bitwiseAND(F.lit(_low_bytes(n)))
    triples = (spelled.groupBy(last(3).alias("ending"), (F.shiftright("ending", _LENGTH_BITS) >= 3).alias("whole"))
               .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    often = F.col("whole") & (F.col("ordinary") + F.col("toxic") >= LEAST_DOCUMENTS)
    pairs = triples.groupBy(last(2).alias("pair")).agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"),
                                                       F.count_if(often).alias("continued")).orderBy("pair").toPandas()
    pairs = pairs[pairs.ordinary + pairs.toxic >= LEAST_DOCUMENTS]
    pair, ordinary, toxic, continued = (pairs[c].to_numpy(np.int64) for c in pairs.columns)
    single, counts = _grouped(pair & 0xFF, [ordinary, toxic])
    one = kneser_ney_level(single, counts, np.bincount(pair & 0xFF, minlength=256)[single], 1, None)
    return [one, kneser_ney_level(pair, (ordinary, toxic), continued, 2, one)]


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (id, label), where label 1 marks toxic text.

    The counts cover every labelled document but a fifth, from which a bounded sample calibrates
    the score. Labelled ids without a document, and null labels, are ignored. Without labels of
    both kinds every text gets the same score.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL")
    calibrates = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(CALIBRATION_PART)) == 0
    words = (texts.join(labels.where(~calibrates), "id")
             .select("label", F.explode(F.array_distinct(F.split(F.lower("text"), WHITE_SPACE))).alias("word"))
             .where("word <> ''").groupBy(F.col("word").cast("binary").alias("word"))
             .agg(F.sum(1 - F.col("label")).cast("long").alias("ordinary"), F.sum("label").cast("long").alias("toxic")))
    model = ToxicityModel.of_words(cut_lineage(words))
    sample = cut_lineage(texts.join(sample_of_labels(labels.where(calibrates), CALIBRATION_DOCUMENTS, "calibration"), "id")
                         .select("label", *_keyed("text")))
    rows = (sample.select("label", "key").join(model.measures(sample.select("key", "text")), "key", "left")
            .select("label", "measures").toPandas())
    none = [0.0] * MEASURES
    measures = np.array([none if m is None else m for m in rows.measures], float).reshape(-1, MEASURES)
    return ToxicityModel(model.sequences, model.telling_map, Calibration.fit(measures, rows.label.to_numpy(float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score_column: str = "toxicity_score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1, as ``score_column``. Null counts as
    empty text, which gets the score of a text without any telling word."""
    key, text = _keyed(text_column)
    found = model.measures(documents.select(key, text)).withColumnRenamed("key", "_text_key")
    curve = model.calibration
    logit = F.lit(float(curve.weights[0]))
    for i in range(MEASURES):
        measure = F.coalesce(F.get("measures", F.lit(i)), F.lit(0.0))
        logit = logit + (measure - float(curve.center[i])) / float(curve.scale[i]) * float(curve.weights[i + 1])
    kept = [c for c in documents.columns if c != score_column]
    scored = found.select("_text_key", (1 / (1 + F.exp(-logit))).alias("_score"))
    empty = float(curve.score(np.zeros(MEASURES)))
    return (documents.withColumn("_text_key", key).join(scored, "_text_key", "left")
            .select(*kept, F.coalesce("_score", F.lit(empty)).alias(score_column)))
