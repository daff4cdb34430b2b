"""Runs of repeated words against a plain search of every lag."""

import random

import pytest

from agrolens.llm.runs import Repetition, find_runs


def plain_runs(words, least):
    found = []
    for q in range(1, len(words) // least.periods + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = at - q, end - at + q
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, q))
            if end > at and length >= max(least.words, least.periods * q) and not smaller:
                found.append((start, length, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def text_with_periods(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 3, 30]))) for _ in range(draw.randrange(120))]
    for _ in range(draw.randrange(3) if words else 0):
        start, period = draw.randrange(len(words)), draw.randrange(1, 14)
        for k in range(start, min(len(words), start + draw.randrange(70))):
            words[k] = words[start + (k - start) % period]
    return " ".join(words)


@pytest.mark.parametrize("least", [Repetition(), Repetition(words=12, periods=5)])
def test_runs_match_a_search_of_every_lag(spark, least):
    draw = random.Random(4)
    rows = [(k, text_with_periods(draw)) for k in range(400)]
    rows += [(900, None), (901, " \t\n"), (902, "a A a A a A a A"), (902, "é é " * 8), (903, "word\n" * 60_000)]
    table = spark.createDataFrame([(*row, "x", [1]) for row in rows], "doc_id long, text string, id string, runs array<int>")
    found = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_runs(table, least=least).collect())
    expected = []
    for number, text in rows:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ") if number != 903 else []
        words = [word for word in words if word]
        runs = plain_runs(words, least) if number != 903 else [(0, 60_000, 1)]
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        expected.append((number, runs, " ".join(w for k, w in enumerate(words) if k not in dropped) if words else
                         "word" if number == 903 else ""))
    assert found == sorted(expected)
    assert find_runs(table.limit(0)).count() == 0
