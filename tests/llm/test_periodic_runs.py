"""Periodic runs against direct comparison, on words made up for the tests."""

import random

import numpy as np
import pytest

from mobiflow.llm.periodic_runs import Grammar, collapse, find_runs, word_runs


def _runs_by_comparison(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def _repetitive(rng):
    size, kinds = rng.randint(2, 160), rng.choice([1, 2, 3, 6])
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        start, period, length = rng.randrange(size), rng.randint(1, 14), rng.randint(5, 90)
        for k in range(start + period, min(size, start + length)):
            words[k] = words[k - period]
    return words


def test_extensions_reach_the_first_difference():
    rng = random.Random(5)
    for _ in range(200):
        words = _repetitive(rng)
        pairs = [(a, b) for a in range(0, len(words), 3) for b in range(len(words) + 1) if a != b]
        reach = Grammar(np.array(words)).extensions(*np.array(pairs).T)
        for (a, b), length in zip(pairs, reach):
            assert words[a:a + length] == words[b:b + length]
            end = max(a, b) + length
            assert end == len(words) or words[a + length] != words[b + length]


def test_runs_equal_direct_comparison():
    rng = random.Random(7)
    for _ in range(400):
        words = [b"w%d" % word for word in _repetitive(rng)]
        assert [tuple(run) for run in word_runs(words).tolist()] == _runs_by_comparison(words)


def test_candidates_in_parts_find_the_same(monkeypatch):
    words = [b"w%d" % (k % 7 if 40 < k < 300 else k) for k in range(500)]
    whole = word_runs(words).tolist()
    monkeypatch.setattr("mobiflow.llm.periodic_runs._AT_ONCE", 100)
    assert word_runs(words).tolist() == whole == [[41, 259, 7]]


def test_collapsing_keeps_the_first_period():
    words = [b"start"] + [b"a", b"b", b"c"] * 9 + [b"end"]
    assert collapse(words, word_runs(words)) == [b"start", b"a", b"b", b"c", b"end"]


def test_odd_rows(spark):
    menu = "home news  about\n" * 3000
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, menu, 0), (4, menu, 0), (None, menu, 0), (5, "é x " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long").selectExpr("*", "1 as collapsed")
    got = sorted(((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in find_runs(docs).collect()))
    whole = [(0, 9000, 3)]
    assert got == [(0, whole, "home news about"), (1, [], ""), (2, [], ""), (3, [], ""), (4, whole, "home news about"),
                   (4, whole, "home news about"), (5, [(0, 30, 1)], "é x")]


@pytest.mark.parametrize("size", [0, 1])
def test_tables_without_runs(spark, size):
    docs = spark.range(size).selectExpr("id as doc_id", "'a short text' as text")
    assert find_runs(docs).where("size(runs) > 0").count() == 0
