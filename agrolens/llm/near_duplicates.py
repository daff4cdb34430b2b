"""Near-duplicate documents by a chosen-path similarity join of their word shingles.

Documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.
Sets meet in the nodes of independent trees, which hold the sets that share a few selected minwise
tokens, so similar sets meet in at least one tree. Every link is confirmed on the full sets.

Groups of copies stay cheap, since only the components are asked for. Equal sets collapse to one
representative before the trees. Then each representative is compared only with the one that looks
most similar among all it meets, and with a few that would connect its nodes of the first trees.
What remains separate within a node after that meets the whole node: first by estimates that
leave out no pair that may be linked, then on full sets. Only the links that connect something
leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage
from agrolens.llm.components import connected_components
from agrolens.llm.words import mix, shingle_set, word_hashes
from agrolens.session import ship_package

#: Minwise tokens of which a document keeps one byte each, to estimate similarities.
SKETCH = 256
#: Independent trees; the sets of a node share NODE_TOKENS minwise tokens, others in every tree. Two
#: sets of similarity 0.8 meet in at least one of them with probability 1 - 0.59 ** 24.
TREES = 24
NODE_TOKENS = 4
#: Trees whose nodes are connected by a few comparisons before any is compared exhaustively.
CONNECTED_TREES = 4
#: Largest group in which the partners for that are looked for.
GROUP = 400
#: Standard deviations by which an estimate may fall short before a pair counts as surely not linked.
CERTAIN = 7
#: Shingles that a task compares with each other at a time, about twice as many at most. Each
#: document counts as SET_COST more, which bounds the number of short ones.
CELL_SHINGLES = 1 << 20
SET_COST = 1000
#: Rows of 64 bits in the map that tells which texts are needed, however many there are.
MAP_ROWS = 1 << 17

_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest value of the set under that coordinate's order."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 256):
        np.minimum(least, (shingles[begin : begin + 256, None] * _FACTORS).min(axis=0), out=least)
    return least


def _node_keys(tokens: np.ndarray) -> np.ndarray:
    """The node of the set in every tree."""
    keys = np.arange(TREES, dtype=np.uint64)
    for own in tokens[: TREES * NODE_TOKENS].reshape(NODE_TOKENS, TREES):
        keys = mix(keys * np.uint64(3) + own)
    return keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, first, second, nodes, sketches = [], [], [], [], []
        for words in word_hashes(batch.column("text")):
            shingles = shingle_set(words, size)
            counts.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64)))
            second.append(int(mix(shingles).sum(dtype=np.uint64)))
            tokens = minwise_tokens(shingles)
            nodes.append(_node_keys(tokens))
            sketches.append((tokens >> np.uint64(32)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(counts, pa.int64()),
            pa.array(np.array(first, np.uint64).view(np.int64)),
            pa.array(np.array(second, np.uint64).view(np.int64)),
            pa.array(nodes, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
        ], ["id", "n_shingles", "sum_1", "sum_2", "nodes", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(word_hashes(batch.column("text_a")), word_hashes(batch.column("text_b"))):
            a, b = shingle_set(left, size), shingle_set(right, size)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``texts`` (id, text) of the ``wanted`` distinct ids. A small map of bits leaves out most others before the
    join, so that their texts are not shuffled."""
    row = F.pmod(F.xxhash64("id"), F.lit(MAP_ROWS)).alias("row")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(id, 'bit'), 64) AS int))")
    needed = wanted.groupBy(row).agg(F.bit_or(bit).alias("bits"))
    return (texts.withColumn("row", row).join(F.broadcast(needed), "row").where(F.col("bits").bitwiseAND(bit) != 0)
            .select("id", "text").join(wanted, "id"))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold, written out once."""
    wanted = cut_lineage(pairs.distinct())
    used = wanted.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    own = _texts_of(texts, used)
    joined = (wanted.join(own.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return cut_lineage(joined.mapInArrow(partial(_similar, size=size, percent=percent), "a long, b long"))


def _least_agreement(percent: int, deviations: int = 3) -> int:
    """Minwise tokens in which linked sets agree, less some standard deviations."""
    share = percent / 100
    return int(SKETCH * share - deviations * (SKETCH * share * (1 - share)) ** 0.5)


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each group of documents the fewest pairs, most similar first, that would connect all
    that may be linked."""
    least = _least_agreement(percent)
    for batch in batches:
        left, right, agreement, trees = [], [], [], []
        for tree, group in zip(batch.column("tree").to_pylist(), batch.column("members").to_pylist()):
            codes = np.frombuffer(b"".join(m["sketch"] for m in group), np.uint8).reshape(len(group), -1)
            sizes = np.array([m["n_shingles"] for m in group])
            same = (codes[:, None] == codes).sum(axis=2)
            fits = 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
            x, y = np.nonzero(np.triu(fits & (same >= least), 1))
            ids = np.array([m["id"] for m in group])
            labels = ids.copy()
            for at in np.argsort(-same[x, y], kind="stable").tolist():
                one, other = labels[x[at]], labels[y[at]]
                if one != other:
                    labels[labels == other] = one
                    left.append(int(ids[x[at]]))
                    right.append(int(ids[y[at]]))
                    agreement.append(int(same[x[at], y[at]]))
                    trees.append(tree)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64()),
                                          pa.array(agreement, pa.int64()), pa.array(trees, pa.int32())],
                                         ["a", "b", "agreement", "tree"])


def _pairs_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b, agreement, tree) within nodes; members are (tree, node, size, id).
    Large nodes are dealt to groups of bounded size."""
    group = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("size") / GROUP))
    groups = (members.join(sets.select("id", "n_shingles", "sketch"), "id").groupBy("tree", "node", group)
              .agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("members"))
              .where(F.size("members") > 1).select("tree", "members"))
    return groups.mapInArrow(partial(_candidates, percent=percent), "a long, b long, agreement long, tree int")


def connecting_links(ids: list[int], labels: list[int], outside: list[bool], sets: list[np.ndarray],
                     percent: int) -> list[tuple[int, int]]:
    """The fewest links that connect all labels which links connect. Every document that is
    ``outside`` is compared with all others of another label."""
    links, label = [], np.array(labels)
    sizes = np.array([len(own) for own in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    for i in np.flatnonzero(outside).tolist():
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if not (fits & (label != label[i])).any():
            continue
        own = np.zeros(len(values), np.int64)
        own[codes[starts[i] : starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(own[codes], starts)
        for j in np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both)).tolist():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((ids[i], ids[j]))
    return links


def may_be_linked(tree: int, labels: np.ndarray, outside: np.ndarray, sizes: np.ndarray, nodes: np.ndarray,
                  codes: np.ndarray, percent: int) -> np.ndarray:
    """Which documents of a node a link may connect with another label, by their sketches ``codes``. One
    side of such a link is ``outside``. Pairs that met in an earlier tree are left to that one."""
    least = _least_agreement(percent, CERTAIN)
    found = np.zeros(len(labels), bool)
    for i in np.flatnonzero(outside).tolist():
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(fits & (labels != labels[i]))
        others = others[np.count_nonzero(codes[others] == codes[i], axis=1) >= least]
        others = others[~(nodes[others, :tree] == nodes[i, :tree]).any(axis=1)]
        found[others] = True
        found[i] |= len(others) > 0
    return found


def _possible_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The documents (cell, tree, id, label, outside, n_shingles, nodes, sketch), sorted by cell, that may
    have links to another label of their cell."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, cell in groupby(rows, itemgetter(0)):
        cells, trees, ids, labels, outside, sizes, nodes, sketches = zip(*cell)
        codes = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), -1)
        kept = pa.array(may_be_linked(trees[0], np.array(labels), np.array(outside), np.array(sizes), np.array(nodes),
                                      codes, percent))
        if kept.true_count:
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(ids, pa.int64()), pa.array(labels, pa.int64()),
                                              pa.array(outside, pa.bool_())], ["cell", "id", "label", "outside"]).filter(kept)


def _links_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of documents (cell, id, label, outside, shingles), which come sorted by cell."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, cell in groupby(rows, itemgetter(0)):
        _, ids, labels, outside, shingles = zip(*cell)
        links = connecting_links(ids, labels, outside, [np.frombuffer(own, np.uint64) for own in shingles], percent)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(words, size).tobytes() for words in word_hashes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _links_between_labels(members: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the labels of each node; members are (tree, node, id, label).

    One side of every such link is outside the node's largest label, so only those documents meet
    all others. Large nodes are cut into rows of all documents and columns of those outside, and
    each cell is compared alone. Texts are read only for documents whose sketches leave a link possible.
    """
    weighed = members.join(sets.select("id", (F.col("n_shingles") + SET_COST).alias("weight")).distinct(), "id")
    nodes = (weighed.groupBy("node", "label").agg(F.sum("weight").alias("weight")).groupBy("node")
             .agg(F.max(F.struct("weight", "label")).alias("largest"), F.sum("weight").alias("weight"))
             .where("weight > largest.weight")
             .select("node", F.col("largest.label").alias("common"),
                     F.ceil(F.col("weight") / CELL_SHINGLES).alias("rows"),
                     F.ceil((F.col("weight") - F.col("largest.weight")) / CELL_SHINGLES).alias("columns")))
    place = F.xxhash64("id", "node")
    cells = F.expr("""concat(transform(sequence(0L, columns - 1), c -> array(row, c)),
                             if(outside, transform(array_remove(sequence(0L, rows - 1), row), r -> array(r, column)), array()))""")
    dealt = (members.join(nodes, "node")
             .withColumns({"outside": F.col("label") != F.col("common"), "row": F.pmod(place, "rows"),
                           "column": F.pmod(place, "columns")})
             .select("tree", "node", "id", "label", "outside", F.explode(cells).alias("cell"))
             .select(F.xxhash64("node", "cell").alias("cell"), "tree", "id", "label", "outside"))
    possible = cut_lineage(dealt.join(sets.select("id", "n_shingles", "nodes", "sketch"), "id")
                           .select("cell", "tree", "id", "label", "outside", "n_shingles", "nodes", "sketch")
                           .repartition("cell").sortWithinPartitions("cell")
                           .mapInArrow(partial(_possible_in_cells, percent=percent),
                                       "cell long, id long, label long, outside boolean"))
    own = (_texts_of(texts, possible.select("id").distinct())
           .mapInArrow(partial(_shingles, size=size), "id long, shingles binary").where("length(shingles) > 0").distinct())
    return cut_lineage(possible.join(own, "id").select("cell", "id", "label", "outside", "shingles")
                       .repartition("cell").sortWithinPartitions("cell")
                       .mapInArrow(partial(_links_in_cells, percent=percent), "a long, b long"))


def _best_pairs(pairs: DataFrame) -> DataFrame:
    """For each document the pair with its most similar partner, and its pairs of the first trees.
    In each of these it meets one group only, so it has fewer than ``GROUP`` of them."""
    both = pairs.select("tree", "agreement", F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("p")).select("tree", "agreement", "p.*")
    partners = both.groupBy("id").agg(F.max_by("other", F.struct("agreement", -F.col("other"))).alias("best"),
                                      F.collect_set(F.when(F.col("tree") < CONNECTED_TREES, F.col("other"))).alias("first"))
    return (partners.select("id", F.explode(F.array_union("first", F.array("best"))).alias("other"))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))


def _nodes(sets: DataFrame) -> DataFrame:
    """(tree, node, size, id) of every representative in the nodes where it meets others."""
    # Dealt by node once, for all three steps.
    members = sets.select(F.posexplode("nodes").alias("tree", "node"), "id").repartition("node").distinct()
    shared = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(members.join(shared, "node"))


def link_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``id_column``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked when 100 * shared >= percent * united, counted over their distinct
    shingles of ``shingle_words`` words. ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the row that carries it.

    Null, empty and blank texts have no shingles and are linked with nothing. A row without an
    id has no component and is kept. Rows that repeat an id count as one document if their texts
    agree. Other columns of the input are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = cut_lineage(texts.mapInArrow(
        partial(_profiles, size=shingle_words),
        "id long, n_shingles long, sum_1 long, sum_2 long, nodes array<long>, sketch binary"))
    same_set = ["n_shingles", "sum_1", "sum_2"]
    filled = profiles.where("n_shingles > 0 AND id IS NOT NULL")
    sets = cut_lineage(filled.groupBy(same_set).agg(F.min("id").alias("id"), F.first("nodes").alias("nodes"),
                                                   F.first("sketch").alias("sketch")))

    members = _nodes(sets)
    best = _best_pairs(_pairs_in_groups(members, sets, percent))
    links = _confirmed(best, texts, shingle_words, percent)
    labelled = (members.join(connected_components(links), "id", "left")
                .select("tree", "node", "id", F.coalesce("component", "id").alias("label")))
    links = links.unionByName(_links_between_labels(labelled, sets, texts, shingle_words, percent))
    components = connected_components(links)

    by_set = (sets.select(*same_set, "id").join(components, "id", "left")
              .select(*same_set, F.coalesce("component", "id").alias("component")))
    return (profiles.select("id", *same_set).join(by_set, same_set, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
