"""Near-duplicate links among many documents that share most of their words."""

import numpy as np

from agrolens.llm.near_duplicates import SKETCH, TREES, connecting_links, link_near_duplicates, may_be_linked


def test_every_link_is_found_among_many_texts_of_one_template(spark):
    # Documents 2k and 2k + 1 share 101 of 125 words, which links them. All others share 100 of 126.
    template = [f"common{i}" for i in range(100)]
    texts = [(n, " ".join([*template, f"pair{n // 2}", *[f"own{n}x{i}" for i in range(12)]])) for n in range(700)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = link_near_duplicates(documents, shingle_words=1, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n - n % 2 for n in range(700)}


def test_every_link_exactly_at_the_threshold_is_found(spark):
    # Documents 2k and 2k + 1 share 8 of 10 words.
    texts = [(n, " ".join([*[f"pair{n // 2}x{i}" for i in range(8)], f"own{n}"])) for n in range(12_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = link_near_duplicates(documents, shingle_words=1, percent=80).collect()
    assert {r.doc_id for r in found if r.component_id != r.doc_id - r.doc_id % 2} == set()


def test_a_group_of_near_copies_yields_only_the_links_that_connect_it():
    # Each set lacks another one of 100 values, so all are linked; the last one shares 79 values.
    sets = [np.delete(np.arange(100, dtype=np.uint64), n) for n in range(50)] + [np.arange(79, dtype=np.uint64)]
    ids = list(range(51))
    links = connecting_links(ids, ids, [n > 0 for n in ids], sets, 80)
    assert len(links) == 49 and {n for link in links for n in link} == set(range(50))


def test_full_sets_are_wanted_once_and_only_where_a_link_is_possible():
    # Sets 0 and 1 agree in 70 percent of their tokens, 2 and 3 in 40 percent of those of set 0.
    codes = np.tile(np.arange(4, dtype=np.uint8)[:, None], SKETCH)
    codes[1, : SKETCH * 7 // 10] = 0
    codes[2:, -SKETCH * 4 // 10 :] = 0
    labels, sizes, nodes = np.arange(4), np.full(4, 100), np.arange(4 * TREES).reshape(4, TREES)
    nodes[:, [3, 5]] = 0
    wanted = [may_be_linked(tree, labels, labels > 0, sizes, nodes, codes, 80).tolist() for tree in (3, 5)]
    assert wanted == [[True, True, False, False], [False] * 4]
