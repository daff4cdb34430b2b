"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost, the sum of squared piece
lengths. Each piece goes to the open sequence that still holds it under every constraint and
whose weighted residual norm is smallest afterwards. Longer pieces go first.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.session import ship_package

END_OF_DOCUMENT = 2
#: Text tokenised at once, and memory for chunks of text and their ids that a worker fills before it
#: forgets those that the text at hand does not use.
SLICE_BYTES, REMEMBERED_BYTES = 16_000_000, 64_000_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. By default only the tokens limit it."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    #: Weights of the residual tokens, documents and attention cost in the norm.
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)


#: Pieces packed by one task. More fill the sequences no better.
GROUP_PIECES = 50_000


_PUNCTUATION, _ALPHANUMERIC = np.zeros((2, 256), bool)
_PUNCTUATION[list(string.punctuation.encode())] = True
_ALPHANUMERIC[list((string.ascii_letters + string.digits).encode())] = True


def _token_starts(data: np.ndarray) -> np.ndarray:
    """Marks positions of UTF-8 text, and its end, where a byte-level tokenizer surely begins a token:
    a space or line feed after a visible character, and punctuation after a letter or digit."""
    starts = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero((data == 32) | (data == 10))
    last, middle, lead = data[at - 1], data[at - 2], data[at - 3]
    # White space of more than one byte begins with C2 and ends below A1, or begins with E1 9A, E2 80, E2 81 or E3 80.
    wide = (middle == 0xC2) & (last < 0xA1) | (lead >= 0xE1) & (lead <= 0xE3) & np.isin(middle, (0x80, 0x81, 0x9A))
    starts[at[(last > 32) & ~((last >= 0x80) & wide)]] = True
    at = np.flatnonzero(_PUNCTUATION[data])
    last, middle = data[at - 1], data[at - 2]
    # After C3 come the accented Latin letters, and the signs for times and divided by.
    starts[at[_ALPHANUMERIC[last] | (middle == 0xC3) & (last != 0x97) & (last != 0xB7)]] = True
    return starts


class _Chunks:
    """Ids of text chunks as little-endian 32-bit bytes, tokenised once per worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Texts that the tokenizer reads as one token.
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.opens = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.opens[number] = token.startswith(("\u0120", "\u010a"))  # how the vocabulary writes a space and a line feed
        self.chunks = self.ids = pa.array([], pa.large_binary())

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        texts = [chunk.decode() for chunk in chunks.to_pylist()]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.large_binary())

    def _encoded_together(self, chunks: pa.Array) -> pa.Array:
        """One call for chunks that each begin with their only white space, where the ids are cut apart again."""
        text = b"".join(chunks.to_pylist()).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = 4 * np.append(np.flatnonzero(self.opens[ids]), len(ids))
        if len(cuts) != len(chunks) + 1:
            return self._encoded(chunks)
        return _binary(cuts, ids)

    def _learn(self, new: pa.Array) -> None:
        joinable = pc.match_substring_regex(new, r"^[ \n]\S+$")
        single, joined = new.filter(pc.invert(joinable)), new.filter(joinable)
        ids = [self._encoded_together(joined[k : k + 10_000]) for k in range(0, len(joined), 10_000)]
        self.chunks = pa.concat_arrays([self.chunks, single, joined])
        self.ids = pa.concat_arrays([self.ids, self._encoded(single), *ids])

    def spell(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk."""
        found = chunks.dictionary_encode()
        place = pc.index_in(found.dictionary, value_set=self.chunks)
        if place.null_count:
            new = found.dictionary.filter(place.is_null())
            if self.chunks.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
                used = place.drop_null()
                self.chunks, self.ids = self.chunks.take(used), self.ids.take(used)
            self._learn(new)
            place = pc.index_in(found.dictionary, value_set=self.chunks)
        return self.ids.take(place.take(found.indices))


def _binary(cuts: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """The stretches of ``data`` between ``cuts``, which are in bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])


_known: dict[str, _Chunks] = {}


def token_bytes(texts: list[bytes | None], tokenizer_path: str) -> Iterator[bytes]:
    """For each UTF-8 text its ids, then the end mark, as little-endian unsigned 32-bit integers.

    Texts are cut where a token surely begins, so the ids of the chunks, joined, are the ids of the
    text. A text with a special token stays whole.
    """
    if tokenizer_path not in _known:
        _known[tokenizer_path] = _Chunks(tokenizer_path)
    known = _known[tokenizer_path]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    texts = [text or b"" for text in texts]
    slices = np.cumsum([len(text) for text in texts]) // SLICE_BYTES
    for _, group in groupby(zip(slices.tolist(), texts), itemgetter(0)):
        part = [text for _, text in group]
        data, edges = b"".join(part), np.cumsum([0, *map(len, part)])
        starts = _token_starts(np.frombuffer(data, np.uint8))
        for text, begin in zip(part, edges.tolist()):
            if any(token in text for token in known.special):
                starts[begin : begin + len(text)] = False
        starts[edges] = True
        cuts = np.flatnonzero(starts)
        ids = known.spell(_binary(cuts, data))
        _, offsets, spelled = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(cuts, edges)].tolist() if len(ids) else [0] * len(edges)
        for begin, stop in zip(at, at[1:]):
            yield spelled[begin:stop].to_pybytes() + end if stop > begin else end


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_path: str, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        for row, ids in zip(batch.column("row").to_pylist(), token_bytes(texts, tokenizer_path)):
            total = len(ids) // 4
            cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
            rows += [(row, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]))
                     for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, [batch.column("row").type, *[pa.int64()] * 4])], ["row", "piece", "start", "length", "ids_crc32"])


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                     length: int = 1024) -> DataFrame:
    """Cut every tokenised document into pieces of ``length`` ids; only its first may be shorter.

    Returns ``id_column``, piece, start, length and ids_crc32. Null texts count as empty: one
    piece that holds the end mark.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
            .mapInArrow(partial(_pieces, tokenizer_path=tokenizer_path, length=length),
                        f"row {kind}, piece long, start long, length long, ids_crc32 long")
            .withColumnRenamed("row", id_column))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given their lengths in descending order.

    Open sequences are kept by their free tokens, and among those by the rest of their norm, so
    the first one that fits is the best of its kind.
    """
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[tuple[float, int, int, int]]] = [[] for _ in range(capacity.tokens + 1)]
    filled = 0  # bit t is set while a sequence with t free tokens is open
    by_tokens, by_documents, by_attention = capacity.weights
    opened = 0
    for at, length in enumerate(lengths.tolist()):
        cost = length * length
        best, best_norm = None, float("inf")
        left = filled >> length
        while left:
            tokens = length + (left & -left).bit_length() - 1
            norm = by_tokens * ((tokens - length) / capacity.tokens) ** 2
            if norm >= best_norm:
                break
            for place, (rest, _, attention, _) in enumerate(free[tokens]):
                if attention >= cost:
                    if norm + rest < best_norm:
                        best, best_norm = (tokens, place), norm + rest
                    break
            left &= left - 1
        if best is None:
            tokens, documents, attention, own = capacity.tokens, capacity.documents, capacity.attention, opened
            opened += 1
        else:
            tokens, place = best
            _, documents, attention, own = free[tokens].pop(place)
            if not free[tokens]:
                filled ^= 1 << tokens
        number[at], offset[at] = own, capacity.tokens - tokens
        tokens, documents, attention = tokens - length, documents - 1, attention - cost
        if tokens and documents and attention:
            rest = (by_documents * (documents / capacity.documents) ** 2
                    + by_attention * (attention / capacity.attention) ** 2)
            insort(free[tokens], (rest, documents, attention, own))
            filled |= 1 << tokens
    return number, offset


def _pack(table: pa.Table, capacity: Capacity) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("order", "ascending"), ("piece", "ascending")])
    number, offset = best_fit(table.column("length").to_numpy(), capacity)
    first = table.column("group")[0].as_py() << 32
    return (table.drop_columns(["group", "order"]).append_column("sequence_id", pa.array(number + first))
            .append_column("offset", pa.array(offset)))


def pack_sequences(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (with a column ``length`` and ``piece``).

    Sequences are filled from their start without gaps. Pieces are dealt at random to groups of
    about ``group_pieces``, each packed on its own, so the work spreads at any size. Equal rows
    are packed as separate pieces. An empty table gives an empty result.
    """
    if capacity.attention < capacity.tokens ** 2 or capacity.documents < 1:
        raise ValueError("a full piece must fit into an empty sequence")
    ship_package(pieces.sparkSession)
    pieces = cut_lineage(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))
    order = F.xxhash64(*pieces.columns)
    dealt = pieces.withColumn("order", order).withColumn("group", F.pmod(F.xxhash64("order", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(table: pa.Table) -> pa.Table:
        return _pack(table, capacity)

    return dealt.groupBy("group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")
