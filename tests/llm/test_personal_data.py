"""Personal data: exact spans against Python's own regular expressions, and what the votes add.

All names, numbers and addresses here are made up for the tests."""

import random
import re

import pytest

from castwork.llm.personal_data import KINDS, find_personal_data, reliabilities

EXACT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sums_up(digits):
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def exact_spans(text):
    found = []
    for kind in KINDS:
        for m in re.finditer(EXACT[kind], text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")),
                    "card": 16 <= len(digits) <= 19 and sums_up(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


@pytest.fixture(scope="module")
def found(spark):
    pick = random.Random(5)
    parts = ["a.b@c.d", "x@y", "@", "_", "é", "😀", " ", "-", ".", "+", "1", "25", "256", "4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "1.2.3.4.5",
             "+1 (377) 555-0271", "(", ")", "word ", "007.1.2.3", "a@b.c_d@e.f"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(700)]
    texts += [None, "", "9" * 50000, "a" * 50000, "1 " * 20000, "m@n.op " * 3000, "1.2.3.4", "+12345678 ", "+1" * 5000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "10.0.0.1", 0)]
    return rows, find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)).collect()


def test_exact_spans_equal_pythons(found):
    rows, got = found
    assert sorted(((r.doc, [(s.kind, s.start, s.end) for s in r.spans if s.base]) for r in got), key=str) == sorted(((i, exact_spans(t)) for i, t, _ in rows), key=str)


def test_added_spans_overlap_no_others(found):
    for r in found[1]:
        base = [s for s in r.spans if s.base]
        if len(base) < 100:
            assert not any(s.start < b.end and b.start < s.end for s in r.spans if not s.base for b in base)


def test_votes_find_what_exact_patterns_merge(spark):
    numbers = ["4111111111111111", "5500000000000004", "4012888888881881"]
    texts = [f"my card {n} and +1 (377) 555-0{i:03d} there" for i, n in enumerate(numbers * 20)]
    texts += ["pay by card 4111111111111111 5500000000000004 now", "ticket 4111111111111112 5500000000000005 now", "plain words only"]
    got = {r.doc: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[60] == [("card", 12, 28), ("card", 29, 45)]
    assert got[61] == [] and got[62] == []


def test_reliabilities_follow_agreement():
    likely, rates = reliabilities({("card", "1111"): 500, ("card", "0000"): 500, ("card", "1101"): 20, ("card", "0010"): 20})
    assert likely["card", "1111"] > 0.99 and likely["card", "0010"] < 0.1
    assert rates["lists", True]["1"] > 0.8


def test_no_texts_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
