import random

import pytest

from castwork.llm import suffix_dedup as S


def brute(texts, width):
    """Kept bytes per document, by a set of all strings seen so far."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        cut = bytearray(len(text))
        for i in range(len(text) - width + 1):
            s = text[i:i + width]
            if s in seen:
                cut[i:i + width] = b"\1" * width
            seen.add(s)
        out[doc] = bytes(b for b, c in zip(text, cut) if not c)
    return out


def made_up_texts(seed):
    """Random words with passages that recur whole, clipped, edited and overlapping."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(4)]
    texts = {}
    for doc in range(120):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(s)), 2))
            parts += [s if rng.random() < .4 else s[a:b], prose(rng.randint(0, 5))]
        texts[doc] = "".join(parts)
    texts[200] = texts[3]
    texts[201] = "ab" * 400
    texts[202] = ""
    texts[203] = "x" * 99
    return texts


@pytest.mark.parametrize("crowded, segment", [(2000, 1 << 20), (3, 3000)])
def test_same_as_brute_force(spark, monkeypatch, crowded, segment):
    monkeypatch.setattr(S, "CROWDED", crowded)
    texts = made_up_texts(crowded)
    df = spark.createDataFrame([(k, v) for k, v in texts.items()], "doc_id long, text string").repartition(5)
    got = {r.doc: bytes(r.kept) for r in S.remove_repeats(df).collect()}
    assert got == brute({k: v.encode() for k, v in texts.items()}, 100)


def test_a_passage_in_most_texts_needs_no_row_for_each_of_its_strings(spark, monkeypatch):
    rng, made = random.Random(9), []
    line = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage = line(300)
    texts = {i: line(150) + ".\n" + passage + "\n" + line(150) for i in range(400)}
    stored = S.stored
    monkeypatch.setattr(S, "stored", lambda df, name: made.append((name, out := stored(df, name))) or out)
    monkeypatch.setattr(S, "CROWDED", 50)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(40)
    got = {r.doc: bytes(r.kept) for r in S.remove_repeats(df).collect()}
    assert got == brute({k: v.encode() for k, v in texts.items()}, 100)
    one_by_one = dict(made)["crowded-pieces"].selectExpr("sum(n)").first()[0]
    assert 0 < one_by_one <= S.BLOCK * len(texts)


def test_odd_rows(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = [(None, long, 1), (1, long, 2), (1, long, 2), (2, None, 3), (3, "", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = sorted(((r.doc or -1, r.n_bytes, len(r.kept)) for r in S.remove_repeats(df).collect()))
    assert [o for o in out if o[0] == 1] == [(1, 300, 0)] * 2
    assert {o[0]: o[1:] for o in out if o[0] > 1} == {2: (0, 0), 3: (0, 0)}
    assert S.remove_repeats(df.limit(0)).count() == 0
