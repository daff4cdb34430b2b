"""Collocations against plain counts of every phrase."""

import random
import re
from collections import Counter

import pytest

from agrolens.llm import phrases
from agrolens.llm.phrases import find_collocations


def plain_collocations(rows, least, top):
    counts, total, result = Counter(), Counter(), []
    for lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = [word for word in re.split(r"[ \t]+", piece) if word]
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[k : k + size])) for size in (1, 2, 3)
                          for k in range(len(words) - size + 1))
    able = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    for (lang, phrase), a in able.items():
        if any(own == lang and len(longer) == 3 and len(phrase) == 2 and phrase in (longer[:2], longer[1:]) and
               100 * n >= 50 * a for (own, longer), n in able.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked = []
    for own in total:
        best = sorted(row for row in result if row[0] == own)[:top]
        ranked += [(own, rank, phrase.decode(), -a, left, right, total[own], -score)
                   for rank, (_, score, a, phrase, left, right) in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("held, full, block", [(500_000, 4096, 200_000), (150, 4, 7)])
def test_phrases_match_plain_counts(spark, monkeypatch, held, full, block):
    """Small limits let containers burst, runs spill and long texts be counted in parts."""
    for name, value in (("HELD_SEQUENCES", held), ("FULL_CONTAINER", full), ("BLOCK_WORDS", block)):
        monkeypatch.setattr(phrases, name, value)
    draw = random.Random(1)
    word = lambda: draw.choice("ab cd É é Zz | of of of the new york city".split(" "))
    rows = [(draw.choice(["en", "de", None]), "".join(word() + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "."])
                                                      for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("es", " .,\n"), ("en", "the " * 5000)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    found = sorted(map(tuple, find_collocations(table.repartition(3), least=5, top=40).collect()))
    assert found == plain_collocations(rows, 5, 40)
    assert find_collocations(table.limit(0)).count() == 0
