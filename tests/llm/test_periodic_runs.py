"""Periodic runs against a search that compares every word with every later one."""

import random

import numpy as np
import pytest

from castwork.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            if end > start and size >= max(6, 4 * period):
                found.setdefault((start, size), period)
            start = end + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def looped(pick, alphabet, size):
    words = [pick.randrange(alphabet) for _ in range(size)]
    if size > 10:
        start, end = sorted(pick.sample(range(size), 2))
        period = pick.randint(1, max(1, (end - start) // 4))
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_exhaustive_search(seed):
    pick = random.Random(seed)
    for _ in range(60):
        texts = [looped(pick, pick.choice([1, 2, 3, 50]), pick.choice([0, 1, 5, 6, 7, 30, 90, 300])) for _ in range(pick.randint(1, 6))]
        found = find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts], np.int64))
        assert [tuple(map(int, r)) for r in zip(*found)] == [(i, *r) for i, t in enumerate(texts) for r in sorted(every_run(t), key=lambda r: (r[0], r[2]))]


def test_texts_are_collapsed_to_first_periods(spark):
    texts = [(1, "go on on on on on on\x0b\x0con  now", 7), (1, "go on on on on on on\x0b\x0con  now", 7), (2, None, None), (None, " \t\n", 1), (3, "", 2),
             (4, "x " + "a b\nc " * 5 + "a y", 3), (5, "a\x1ca a a a a", 4)]
    found = periodic_runs(spark.createDataFrame(texts, "doc_id long, text string, runs long"))
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    loop = (1, 9, [(1, 7, 1)], "go on now")
    assert got == sorted([loop, loop, (2, 0, [], ""), (None, 0, [], ""), (3, 0, [], ""), (4, 18, [(1, 16, 3)], "x a b c y"),
                          (5, 4, [], "a\x1ca a a a a")], key=str)


def test_no_texts_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
