"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from castwork.llm import lexical_search
from castwork.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def every_score(docs, queries, k):
    """Scores by the formula alone: (query, rank, doc, score)."""
    counted = [(doc, terms(text)) for doc, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for query, text in queries:
        asked.setdefault(query, set()).update(terms(text))
    rows = []
    for query, wanted in asked.items():
        scored = []
        for doc, c in counted:
            if not c:
                continue
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0:
                scored.append((-score, doc is not None, doc))
        rows += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return rows


def by_place(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, str(r[0]), r[1]))


@pytest.mark.parametrize("window", [16, 4096])
def test_search_equals_scoring_all(spark, monkeypatch, window):
    monkeypatch.setattr(lexical_search, "WINDOW", window)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    pick = random.Random(window)
    words = ["the", "The", "of", "naïve", "x1", "42", "île", "rare"] + [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, pick.choice([" ", ", ", "\n", "_"]).join(pick.choices(words, common, k=pick.randint(1, 40)))) for i in range(400)]
    docs += [(1000, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]), (1001, None), (1002, ""), (1003, " -- "), (1004, "rare " * 3000)]
    queries = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(12)]
    queries += [(50, None), (51, "unheard"), (None, "of rare"), (52, "the w3"), (52, "w4"), (53, "the w3 w4")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k=7, shard_postings=900)
    assert by_place(found.collect()) == by_place(every_score(docs, queries, 7))


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices(["a", "bb", "Ccc", "é"], k=5000)).encode()
    whole = lexical_search.term_counts(text)
    monkeypatch.setattr(lexical_search, "PIECE", 7)
    assert lexical_search.term_counts(text) == whole
