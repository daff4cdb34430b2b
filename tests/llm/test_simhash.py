"""Fingerprint links against a comparison of all pairs, on random and made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from agrolens.llm import simhash
from agrolens.llm.simhash import link_by_fingerprint, similar_fingerprints


def bits(text, size=5):
    words = (text or "").encode().lower().decode().split()
    runs = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    low = dict(prints)
    changed = True
    while changed:
        changed = False
        for a, own in prints.items():
            for b, other in prints.items():
                if (own ^ other).bit_count() <= distance and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_documents_match_all_pairs_and_odd_rows(spark):
    draw = random.Random(2)
    base = [str(draw.randrange(10**6)) for _ in range(400)]
    rows = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(0, 40, 2)]
    rows += [(k, " ".join(str(draw.randrange(99)) for _ in range(k))) for k in range(30)]
    rows += [(50, None), (51, " \n"), (52, "One  WORD"), (53, "one word"), (None, "one word"), (54, "É é"), (54, "x " * 70_000)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, id int, print string")
    found = link_by_fingerprint(table).collect()
    prints = {place: bits(text) for place, (_, text) in enumerate(rows)}
    groups = components({place: own for place, own in prints.items()}, 4)
    least = {}
    for place, (own, _) in enumerate(rows):
        if own is not None:
            least[groups[place]] = min(own, least.get(groups[place], own))
    expected = [(own, f"{prints[place]:016x}", least.get(groups[place])) for place, (own, _) in enumerate(rows)]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert link_by_fingerprint(table.limit(0)).count() == 0


@pytest.mark.parametrize("group", [4096, 16])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, group):
    """Small groups send the same rows through longer chains and pairs of parts."""
    monkeypatch.setattr(simhash, "GROUP", group)
    draw = np.random.default_rng(group)
    seeds = draw.integers(0, 2**63, 12)
    prints = {int(seed) ^ sum(1 << int(bit) for bit in draw.choice(63, draw.integers(0, 7), replace=False))
              for seed in seeds for _ in range(25)}
    table = spark.createDataFrame([(own,) for own in prints], "print long")
    links = [tuple(row) for row in similar_fingerprints(table, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    low = {own: own for own in prints}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    assert low == components({own: own for own in prints}, 4)
