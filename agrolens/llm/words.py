"""Words and word shingles of whole Arrow string columns as 64-bit hashes.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z lower-cased.
All words of a batch are hashed at once from its text buffer: a polynomial over the bytes of
a word is the difference of two prefix sums, scaled back to the word's start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18

_BYTE = np.arange(256)
_BYTE[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mix(_BYTE.astype(np.uint64) + np.uint64(1))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = (both[0], both[1])
    return _powers


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``; ``starts`` are the positions at which texts
    begin, where a word ends even without white space."""
    inside = np.concatenate(([False], ~IS_SPACE[data], [False]))
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = starts[(starts > 0) & (starts < len(data))]
    begins[cut] |= inside[1:-1][cut]
    ends[cut - 1] |= inside[1:-1][cut - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hash_block(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins, ends = word_spans(data, offsets[:-1])
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[begins]) * inverse[begins])
    return words, np.searchsorted(begins, offsets)


def texts_in_blocks(column: pa.Array | pa.ChunkedArray):
    """Yield (bytes, offsets) of consecutive texts, about ``BLOCK_BYTES`` at a time.
    Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(column: pa.Array | pa.ChunkedArray):
    """Yield the word hashes of each text of the column, in order."""
    for data, offsets in texts_in_blocks(column):
        words, bounds = _hash_block(data, offsets)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield words[begin:end]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + words[k : k + count]
    return np.unique(mix(joined))
