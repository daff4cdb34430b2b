"""Runs of words that repeat with a fixed period, found on sparse diagonals.

Words ``q`` apart that are identical lie on the diagonal of lag ``q``, and a run is a long stretch
of one diagonal. Each word looks up its earlier occurrence and so extends the match of one lag; a
lag that ends with sufficient length is a run. To keep the diagonals sparse, occurrences are those
of a word with the words before it: as many as a run of that period must match. In such a context
the nearest earlier occurrence is the only lag that can belong to a run, since two lags would give
the run a smaller period. Periods are searched in classes, each with longer contexts than
the one before, and only where the shorter ones recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.words import mix
from agrolens.session import ship_package

#: Words searched together; a longer text is searched alone.
BLOCK_WORDS = 500_000


@dataclass(frozen=True)
class Repetition:
    """What counts as a run: at least so many words, and so many periods."""

    words: int = 6
    periods: int = 4


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _moved(values: np.ndarray, by: int) -> np.ndarray:
    """Each position's value ``by`` positions earlier; the first ones keep no meaning."""
    return np.concatenate([values[:by], values[: len(values) - by]])


def _earlier(contexts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``at`` the distance to the nearest earlier one with an equal context, else 0,
    and whether any other position has an equal one."""
    order = np.argsort(contexts[at], kind="stable")
    ordered = at[order]
    second = np.flatnonzero(contexts[ordered[1:]] == contexts[ordered[:-1]]) + 1
    lag, recurs = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    lag[order[second]] = ordered[second] - ordered[second - 1]
    recurs[order[second]] = recurs[order[second - 1]] = True
    return lag, recurs


def periodic_runs(words: np.ndarray, starts: np.ndarray, least: Repetition = Repetition()) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` are 64-bit hashes of the words of several texts, which begin at ``starts``.
    """
    place = np.arange(len(words))
    lengths = np.diff(np.append(starts, len(words)))
    place -= np.repeat(starts, lengths)
    # Hashes of the contexts of ``known`` words, a power of two, that end at each word.
    hashes, known = mix(words + np.repeat(mix(starts.astype(np.uint64)), lengths)), 1
    at, recurs, before, found, period = np.arange(len(words)), None, 1, [], 1
    while len(at) and period * least.periods <= lengths.max():
        # All periods of the class match at least this far, and any two of them fit into a context.
        context = (least.periods - 1) * period
        longest = context // 2
        if recurs is not None:  # go on where all shorter contexts within this one recur
            repeated = at[recurs]
            group = np.cumsum(np.diff(repeated, prepend=-2) != 1)
            in_row = np.arange(len(repeated)) - np.searchsorted(group, group)
            at = repeated[in_row >= context - before]
        at = at[place[at] >= context - 1]
        while 2 * known <= context:
            hashes, known = _joined(hashes, _moved(hashes, known)), 2 * known
        lag, recurs = _earlier(_joined(hashes, _moved(hashes, context - known)), at)
        # A diagonal goes on while successive words keep the lag.
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        first, last, q = at[new], at[np.append(new[1:], len(at)) - 1] if len(new) else at[new], lag[new]
        start = first - context + 1 - q
        long = (q >= period) & (q <= longest) & (last - start + 1 >= np.maximum(least.words, least.periods * q))
        found.append(np.stack([start, last - start + 1, q], axis=1)[long])
        period, before = longest + 1, context
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return b" ".join(words[at] for at in np.flatnonzero(keep).tolist())


def _searched(texts: list[list[bytes]], least: Repetition) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs, counted from the text's first word, and collapsed text of each list of words."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = np.fromiter((hash(word) for text in texts for word in text), np.int64, lengths.sum()).view(np.uint64)
    filled = np.flatnonzero(lengths)
    starts = np.cumsum(lengths) - lengths
    runs = periodic_runs(hashes, starts[filled], least) if len(filled) else np.zeros((0, 3), np.int64)
    bounds = np.searchsorted(runs[:, 0], np.append(starts, lengths.sum()))
    for text, start, begin, end in zip(texts, starts, bounds[:-1], bounds[1:]):
        own = runs[begin:end] - [start, 0, 0]
        yield own, _collapsed(text, own) if len(own) else b" ".join(text)


def _runs(batches: Iterator[pa.RecordBatch], least: Repetition) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        done = 0
        while done < len(texts):
            begin, held, size = done, [], 0
            while done < len(texts) and size < BLOCK_WORDS:
                held.append((texts[done].as_py() or b"").split())
                size += len(held[-1])
                done += 1
            runs, collapsed = zip(*_searched(held, least))
            spans = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T.copy()],
                                               ["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[begin:done], pa.ListArray.from_arrays(ends, spans),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              least: Repetition = Repetition()) -> DataFrame:
    """Return ``id_column``, ``runs`` and ``collapsed`` for every row.

    A run is a stretch of consecutive words with smallest period ``q``, at least ``least.words``
    words and ``least.periods`` periods long, that no neighbouring word extends. ``runs`` lists start
    (a word number from 0), length and period, by start and period. ``collapsed`` joins by a space the words
    that no run repeats after its first period. Null, empty and blank texts have no runs and
    collapse to ''. Repeated rows get equal results. Other columns of the input are ignored.
    """
    if least.periods < 4 or least.words < least.periods:
        raise ValueError("a run has at least four periods, and at least as many words")
    ship_package(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_runs, least=least),
                        "id " + kind + ", runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
            .withColumnRenamed("id", id_column))
