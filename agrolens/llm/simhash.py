"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints that differ in few bits are found by pigeonring filtering. The 64 bits form a
ring of segments, one more than the bits that may differ. Whenever two fingerprints are close
enough, there is a segment from which every chain of consecutive segments stays within its
proportional budget: one segment equal, two differing in at most one bit, and so on. Fingerprints
meet under each of their segments, chains rule out most pairs, and the rest are compared in full.

Only components are asked for, so groups of similar fingerprints are explored from one member
to the next instead of pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.llm.components import connected_components
from agrolens.session import ship_package

SEED = 42
BITS = 64
#: Most fingerprints that one search holds. Larger groups use longer chains, then pairs of parts.
GROUP = 4096
#: Shingles whose bits are counted at a time, and fingerprints compared with all others at a time.
COUNTED, FRONT = 1 << 16, 64


def fingerprint(text: bytes, size: int) -> int:
    """The bits set in over half of the hashes of all shingles of ``size`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(size, len(words)) - 1 :]
    first = np.concatenate([[0], ends + 1])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())),
                         "<u8", len(last))
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), COUNTED):
        part = hashes[begin : begin + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text or b"", size) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "print"])


def chains(distance: int) -> list[list[int]]:
    """For each start on the ring the bits of its chains of 1, 2, ... segments."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    segments = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    return [[sum((segments * 2)[start : start + length]) for length in range(1, len(segments) + 1)]
            for start in range(len(segments))]


def _linked(one: np.ndarray, other: np.ndarray, ring: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs keep every chain of ``ring`` within budget, the whole ring last."""
    differing = one[:, None] ^ other
    linked = np.bitwise_count(differing & ring[1]) <= 2 * distance // len(ring)
    at = np.nonzero(linked)
    rest = differing[at]
    viable = np.ones(len(rest), bool)
    for length, bits in enumerate(ring, 1):
        viable &= np.bitwise_count(rest & bits) <= length * distance // len(ring)
    linked[at] = viable
    return linked


def spanning_links(prints: np.ndarray, ring: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of the distinct ``prints`` that chains from one start connect."""
    waiting, left, right = prints, [], []
    while len(waiting) > 1:
        found = _linked(waiting[:FRONT], waiting, ring, distance).sum(axis=1) > 1
        if not found.any():
            waiting = waiting[FRONT:]
            continue
        seed = int(found.argmax())
        front, waiting = waiting[seed : seed + 1], waiting[seed + 1 :]
        while len(front) and len(waiting):
            linked = _linked(front[:FRONT], waiting, ring, distance)
            hit = linked.any(axis=0)
            left.append(front[linked.argmax(axis=0)[hit]])
            right.append(waiting[hit])
            front, waiting = np.concatenate([front[FRONT:], waiting[hit]]), waiting[~hit]
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links_in_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    rings = np.array(chains(distance), np.uint64)
    for batch in batches:
        groups = batch.column("prints")
        prints = groups.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(groups.value_lengths().to_numpy())
        found = [spanning_links(own, rings[start], distance)
                 for start, own in zip(batch.column("start").to_pylist(), np.split(prints, ends[:-1]))]
        left, right = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> BITS - 1 else bits).cast("long")


def _by_segment(prints: DataFrame, rings: list[list[int]]) -> DataFrame:
    """Every fingerprint once for each start, under the bits of that segment."""
    keys = [F.col("print").bitwiseAND(_signed(ring[0])) for ring in rings]
    return prints.select("print", F.posexplode(F.array(*keys)).alias("start", "bits"))


def _by_longer_chain(members: DataFrame, rings: list[list[int]]) -> DataFrame:
    """Members under the bits of two segments, once without each bit of the second, so that
    fingerprints meet that differ there in at most one bit."""
    def keys(ring: list[int]) -> Column:
        second = [1 << bit for bit in range(BITS) if (ring[1] ^ ring[0]) >> bit & 1]
        return F.array(*[F.struct(F.lit(k).alias("without"), F.col("print").bitwiseAND(_signed(ring[1] ^ bit))
                                  .alias("bits")) for k, bit in enumerate(second)])

    chosen = F.coalesce(*[F.when(F.col("start") == start, keys(ring)) for start, ring in enumerate(rings)])
    return members.select("print", "start", F.explode(chosen).alias("key")).select("print", "start", "key.*")


def _links(members: DataFrame, keys: list[str], distance: int) -> DataFrame:
    groups = members.groupBy("start", *keys).agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return groups.select("start", "prints").mapInArrow(partial(_links_in_groups, distance=distance), "a long, b long")


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print) within ``distance`` bits."""
    rings = chains(distance)
    members = cut_lineage(_by_segment(prints, rings))
    # A segment has at most 16 bits, so at any scale few rows say which groups are large.
    large = cut_lineage(members.groupBy("start", "bits").agg(F.count("*").alias("size"))
                        .where(F.col("size") > GROUP).drop("size"))
    if large.isEmpty():
        return _links(members, ["bits"], distance)
    links = _links(members.join(large, ["start", "bits"], "left_anti"), ["bits"], distance)

    longer = cut_lineage(_by_longer_chain(members.join(large, ["start", "bits"], "left_semi"), rings))
    keys = ["start", "without", "bits"]
    parts = longer.groupBy(keys).agg(F.ceil(F.count("*") * 2 / GROUP).cast("int").alias("parts"))
    # Each two parts of a group meet, and with them the pairs within a part.
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != own) | (F.col("parts") == 1))
    dealt = (longer.join(parts, keys).select(*keys, "print", own.alias("own"), F.explode(others).alias("other"))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    return links.unionByName(_links(dealt, ["without", "bits", "low", "high"], distance))


def link_by_fingerprint(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = 5, distance: int = 4) -> DataFrame:
    """Return ``id_column``, ``fingerprint`` as 16 hexadecimal digits and ``component_id`` for every row.

    Rows are linked when their fingerprints differ in at most ``distance`` bits, from 3 to 31.
    ``component_id`` is the smallest id that links reach. Null, empty and blank texts have the
    fingerprint zero and are linked like any other; a text of fewer words is one shingle. A row
    without an id gives no component its id. Rows that repeat an id are linked by their own
    texts. Other columns of the input are ignored.
    """
    if not 3 <= distance < BITS // 2:
        raise ValueError("distance must lie between 3 and 31 bits")
    ship_package(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = cut_lineage(texts.mapInArrow(partial(_fingerprints, size=shingle_words), f"id {kind}, print long"))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("least")))
    links = cut_lineage(similar_fingerprints(distinct.select("print"), distance))
    linked = (connected_components(links)
              .withColumnRenamed("id", "print").join(distinct, "print"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    known = linked.select("print", "component").join(least, "component").select("print", "component_id")
    by_print = distinct.join(known, "print", "left").select("print", F.coalesce("component_id", "least")
                                                            .alias("component_id"))
    return prints.join(by_print, "print", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
