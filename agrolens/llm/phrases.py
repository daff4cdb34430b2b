"""Collocations: phrases whose words stand together far more often than their frequencies explain.

Tasks count word sequences in a trie with burstable containers. A node for each first word holds a hash
container of the two words that follow; a container that grows large bursts into one for each second
word. When a task holds enough, it spills all subtrees as sorted runs. Spark deals the runs to
partitions by their prefix and sorts them, and a merge adds up equal sequences as they stream by, so
no task holds more than one sequence, however frequent its prefix is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.session import ship_package

#: Sequences that a task counts before it spills, and those of one first word before its container bursts.
HELD_SEQUENCES, FULL_CONTAINER = 500_000, 4096
#: Words of a long text counted at a time. With those held they stay below 2 ** NUMBER_BITS.
BLOCK_WORDS, NUMBER_BITS = 200_000, 21
#: What ends a phrase, and the mark that replaces it.
PIECE_END = b"."
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", PIECE_END * 10)
_ROWS = "head string, tail string, n long"


class _Numbers(dict):
    """Numbers words in order of appearance; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseTrie:
    """Counts of all sequences of three words, of fewer at the end of a piece, in one language."""

    def __init__(self):
        self.numbers = _Numbers({PIECE_END: 0})
        self.containers: dict[int, dict[int, int]] = {}
        self.burst = np.zeros(1 << NUMBER_BITS, bool)
        self.size = 0

    def add(self, words: list[bytes], starts: int) -> None:
        """Count the sequences that begin at the first ``starts`` of ``words``."""
        number = np.array([*map(self.numbers.__getitem__, words), 0, 0], np.int64)
        first, second = number[:starts], number[1 : starts + 1]
        third = np.where(second > 0, number[2 : starts + 2], 0)
        deep = self.burst[first]
        paths = np.where(deep, first << NUMBER_BITS | second, first)[first > 0]
        rests = np.where(deep, third, second << NUMBER_BITS | third)[first > 0]
        containers, full = self.containers, set()
        for path, rest in zip(paths.tolist(), rests.tolist()):
            own = containers.get(path)
            if own is None:
                containers[path] = {rest: 1}
                self.size += 1
            elif rest in own:
                own[rest] += 1
            else:
                own[rest] = 1
                self.size += 1
                if len(own) > FULL_CONTAINER and path >> NUMBER_BITS == 0:
                    full.add(path)
        for path in full:
            self.burst[path] = True
            for rest, n in containers.pop(path).items():
                containers.setdefault(path << NUMBER_BITS | rest >> NUMBER_BITS, {})[
                    rest & (1 << NUMBER_BITS) - 1] = n

    def sorted_run(self, lang: str) -> pa.RecordBatch:
        """Rows (head, tail, n): all words of the language under no head, each word as a head, and each
        pair of words as a head with the words that follow it. A tab and the language end every head."""
        held = self.containers.values()
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        rests = np.fromiter(chain.from_iterable(held), np.int64, self.size)
        counts = np.fromiter(chain.from_iterable(map(dict.values, held)), np.int64, self.size)
        paths = np.repeat(np.fromiter(self.containers, np.int64, len(held)), sizes)
        codes = np.where(paths >> NUMBER_BITS > 0, paths << NUMBER_BITS | rests, paths << 2 * NUMBER_BITS | rests)
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        first = codes >> 2 * NUMBER_BITS
        at_word = np.flatnonzero(np.diff(first, prepend=0))
        second, third = codes >> NUMBER_BITS & (1 << NUMBER_BITS) - 1, codes & (1 << NUMBER_BITS) - 1
        pair = second > 0

        words = pa.array([b"", *list(self.numbers)[1:]], pa.binary()).cast(pa.string())
        heads = pc.binary_join_element_wise(words.take(pa.array(first[pair])), words.take(pa.array(second[pair])), " ")
        head = pa.concat_arrays([pa.array([""]), words.take(pa.array(first[at_word])), heads])
        head = pc.binary_join_element_wise(head, lang, "\t")
        tail = pa.concat_arrays([pa.array([""] * (1 + len(at_word))), words.take(pa.array(third[pair]))])
        n = np.concatenate([[counts.sum()], np.add.reduceat(counts, at_word), counts[pair]])
        return pa.RecordBatch.from_arrays([head, tail, pa.array(n)], ["head", "tail", "n"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            words = (text.as_py() or b"").lower().translate(_MARKS).replace(PIECE_END, b" . ").split()
            for begin in range(0, len(words), BLOCK_WORDS):
                part = words[begin : begin + BLOCK_WORDS + 2]
                tries[lang].add(part, min(len(part), BLOCK_WORDS))
                if sum(trie.size for trie in tries.values()) > HELD_SEQUENCES:
                    yield from (trie.sorted_run(own) for own, trie in tries.items() if trie.size)
                    tries.clear()
    yield from (trie.sorted_run(own) for own, trie in tries.items() if trie.size)


def _changes(*columns: pa.Array) -> np.ndarray:
    """Where any of the columns differs from the row before; the first row counts as a change."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns])
    return changed


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up sorted rows (head, tail, n). Returns those that occur ``least`` times, with tail '' for the head itself."""
    names = ["head", "tail", "n"]
    last, before = None, 0  # the open sequence, and how often its head occurs with smaller tails
    for batch in chain(batches, [None]):
        rows = [r for r in (last, batch) if r is not None and r.num_rows]
        if not rows:
            continue
        head, tail, n = (pa.concat_arrays([r.column(name) for r in rows]) for name in names)
        at = np.flatnonzero(_changes(head, tail))
        counts = np.add.reduceat(n.to_numpy(), at)
        head, tail = head.take(pa.array(at)), tail.take(pa.array(at))
        heads = np.flatnonzero(_changes(head))
        of_head = np.add.reduceat(counts, heads)
        of_head[0] += before
        done = len(at)
        if batch is not None:
            done -= 1
            before = int(of_head[-1] - counts[-1])
            last = pa.RecordBatch.from_arrays([head[done:], tail[done:], pa.array(counts[done:])], names)
            heads, of_head = heads[:-1], of_head[:-1]
        often = of_head >= least
        longer = np.flatnonzero((counts[:done] >= least) & (pc.binary_length(tail).to_numpy()[:done] > 0))
        yield pa.RecordBatch.from_arrays([
            head.take(pa.array(np.concatenate([heads[often], longer]))),
            pa.concat_arrays([pa.array([""] * int(often.sum()), pa.string()), tail.take(pa.array(longer))]),
            pa.array(np.concatenate([of_head[often], counts[longer]]))], names)


def phrase_counts(documents: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, phrase, n) of all phrases of one to three words that occur ``least`` times within pieces.
    The phrase '' stands for all words of the language."""
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counted = (texts.mapInArrow(_sequences, _ROWS).repartition("head").sortWithinPartitions("head", "tail")
               .mapInArrow(partial(_merged, least=least), _ROWS))
    return counted.select(F.expr("substring(head, 1 + instr(head, '\t'))").alias("lang"),
                          F.concat_ws(" ", F.substring_index("head", "\t", 1), F.when(F.col("tail") != "", F.col("tail")))
                          .alias("phrase"), "n")


def find_collocations(documents: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50,
                      text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Return the ``top`` phrases of two and three words of each language: lang, rank (from 1), phrase,
    a, l, r, n and score.

    A phrase that occurs ``a >= least`` times is cut into a first part with ``l`` and a rest with ``r``
    occurrences; it scores floor(1000000 * a * a / (l * r)) at the cut where that is least. ``n`` counts
    all words of the language. Phrases end at punctuation and line breaks, and A-Z are lower-cased. A pair
    is left out when one phrase of three words around it holds ``inside_percent`` of its occurrences.
    Ties go to the more frequent phrase, then in byte order. Scores are exact for counts up to 10 ** 15.

    Null, empty and blank texts have no words; a null language counts as ``und``. Repeated rows count
    as often as they occur. Other columns of the input are ignored.
    """
    counts = cut_lineage(phrase_counts(documents, least, text_column, lang_column))
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumnRenamed("n", "a")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size(words) - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"phrase": side, "n": count}), ["lang", side])
    exact = [F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")]
    squared = (exact[0] * exact[0]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    scored = cuts.withColumns({"above": squared, "below": exact[1] * exact[2]}).withColumn(
        "score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    around = (phrases.where(F.size(words) == 3)
              .select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("inside") < inside_percent * F.col("a"), F.lit(True)))
    totals = counts.where("phrase = ''").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
