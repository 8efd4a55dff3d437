"""Each operator against a brute-force version or an exact round trip, odd rows included."""

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from castwork.llm import decontaminate, graph, language_mix, line_quality, mixing, neighbours, queries, rolling, simhash_dedup, token_counts, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blank and repeated rows, a very long text and a column named like a result."""
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, "x"), (3, " \n\t ", None, "a", 3, None), (4, "!!! 123", "en", "b", 7, "x"),
            (5, "the cat sat on the mat " * 20000, "en", "b", 460000, "x"), (6, "one two three four five six", "en", None, 27, "x"),
            (6, "one two three four five six", "en", None, 27, "x"), (None, "one two three", "de", "c", 13, "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def made_up_words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_mix_meets_its_targets(spark, odd):
    rng = random.Random(1)
    size = {None: 300, "a": 40, "b": 4000, "c": 1000, "d": 900}
    rows = [(i, "w " * rng.randint(0, 9), s) for s, n in size.items() for i in range(n)]
    rows = [(k, t, s) for k, (_, t, s) in enumerate(rows)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5.0, 2.0, 1.0]).collect()
    assert len(out) == len(rows) and max(r.copies for r in out) <= 3
    own = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in size}
    weight, target = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}
    left, open_ = sum(own.values()), set(size)
    while True:  # reshare what capped sources can't take
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * own[s]}
        if not full:
            break
        target |= {s: 3 * own[s] for s in full}
        left, open_ = left - sum(3 * own[s] for s in full), open_ - full
    target |= {s: level * weight[s] for s in open_}
    for s in size:
        taken = sum(r["size"] * r.copies for r in out if r.source == s)
        assert {round(r.target, 6) for r in out if r.source == s} == {round(target[s], 6)}
        assert abs(taken - target[s]) <= 9
    assert mixing.mix_sources(odd, [5.0, 2.0, 1.0]).count() == odd.count()
    assert mixing.mix_sources(odd.limit(0), [5.0]).count() == 0


def test_tree_search_is_exact_at_factor_one(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(900, 8)).round(1)
    data[300:600] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0, k=5, shard_rows=200).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    assert set(got) == set(range(0, 900, 50))
    for q, found in got.items():
        best = sorted((float(np.sqrt(((data[i] - data[q]) ** 2).sum())), i) for i in range(900) if i != q)[:5]
        assert [found[k][1] for k in range(1, 6)] == [i for _, i in best]
        assert np.allclose([found[k][0] for k in range(1, 6)], [d for d, _ in best])
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, odd):
    rng = random.Random(3)
    letters = {"xx": "abcdefg", "yy": "efghijk", "zz": "lmnopqr"}
    rows = [(i, made_up_words(rng, 60, letters[lang]), lang) for i, lang in enumerate(list(letters) * 60)]
    rows.append((999, made_up_words(rng, 200, letters["xx"]) + " " + made_up_words(rng, 100, letters["zz"]), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_mix.learn(docs.where("doc_id % 3 != 1 OR doc_id % 2 = 0"))
    out = {r.doc_id: r for r in language_mix.identify(docs, model).collect()}
    assert np.mean([out[i].lang_pred == lang for i, _, lang in rows[:-1]]) > 0.98
    mixed = {x.lang: x.share for x in out[999].languages}
    assert set(mixed) == {"xx", "zz"} and 0.55 < mixed["xx"] < 0.78
    none = {r.doc_id: r.lang_pred for r in language_mix.identify(odd, model).collect()}
    assert none[1] == none[2] == none[3] == none[4] == "und" and none[5] in letters
    assert {r.lang_pred for r in language_mix.identify(odd, language_mix.learn(odd.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_are_the_librarys(spark, odd, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["It's 2024!", "áb  c\n\nd", "x <|endoftext|> y", "É ß z", "a\x1cb\x85c", "ΣΑΣ ΟΔΟΣ", "́ a", "the cat"]
    df = odd.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    if name.endswith(".model"):
        import sentencepiece
        size = lambda t, m=sentencepiece.SentencePieceProcessor(model_file=path): len(m.encode(t))
    else:
        from tokenizers import Tokenizer
        size = lambda t, m=Tokenizer.from_file(path): len(m.encode(t, add_special_tokens=False).ids)
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), size(r.text or "")) for r in df.collect())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(df, path).collect()) == expected


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, odd):
    rng = random.Random(4)
    texts = [made_up_words(rng, 150) for _ in range(20)]
    for _ in range(200):
        words = rng.choice(texts[:20]).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    prints = [fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        new = [min(least[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == least:
            break
        least = new
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc: (r.fingerprint % (1 << 64), r.component) for r in simhash_dedup.near_duplicates(df).collect()}
    assert got == {i: (prints[i], least[i]) for i in range(len(texts))}
    assert len(set(least)) < len(set(prints))
    assert simhash_dedup.near_duplicates(odd).count() == odd.count()
    assert simhash_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_anchors_meet_for_every_close_pair():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 2)))
        assert set(simhash_dedup.anchors(a, 0)) <= set(simhash_dedup.anchors(b, 2))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 200)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 130), 200]}


def test_links_are_searched_for_once(spark, monkeypatch):
    plans, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df, name))
    got = graph.components(spark.range(1, 9).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(9)}
    assert sum(p.count("Range (") for p in plans) == 1


def test_fingerprints_are_not_broadcast_to_be_compared(spark, odd, monkeypatch):
    plans, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    simhash_dedup.near_duplicates(odd)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_line_labels_tell_made_up_junk(spark, odd):
    rng = random.Random(6)
    good = lambda: made_up_words(rng, 12).capitalize() + "."
    junk = lambda: " | ".join(made_up_words(rng, 1) for _ in range(20))
    rows = [(i, "\n".join([good() for _ in range(rng.randint(1, 5))] + [junk() for _ in range(0 if i % 3 else 4)]), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.learn(docs, docs.where("doc_id < 300").select("doc_id", "quality"))
    out = line_quality.score(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([r.predicted == r.quality for r in out]) > 0.95
    scores = [r.score for r in line_quality.score(odd, model).collect()]
    assert len(scores) == 8 and all(0 <= s <= 1 for s in scores)


def test_a_text_keeps_all_of_its_many_languages():
    # Seven made-up languages, each with trigrams of its own; the text is in six of them.
    share = np.full((70, 7), 0.001)
    for k in range(7):
        share[k * 10:k * 10 + 10, k] = 1
    counts = np.array([[40.0] * 60 + [0.0] * 10, [40.0] * 10 + [0.0] * 60])
    part, _ = language_mix.infer(counts, share / share.sum(0), 3.0)
    assert np.allclose(part, [[1 / 6] * 6 + [0], [1] + [0] * 6], atol=0.01)


def test_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(7)
    lines, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=8)
    good, _ = line_quality.marginals(evidence, moves, lines)
    at = 0
    for n in lines:
        chance, total = np.zeros(n), 0.0
        for code in range(1 << n):
            y = [code >> k & 1 for k in range(n)]
            p = np.exp(sum(evidence[at + k] * y[k] for k in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total, chance = total + p, chance + p * np.array(y)
        assert np.allclose(good[at:at + n], chance / total)
        at += n


def test_severity_rises_with_rude_words(spark, odd):
    rng = random.Random(8)
    rows = []
    for i in range(900):  # "grunk" and "blorp" are made-up insults
        rude = rng.randint(1, 9) if i % 4 == 0 else 0
        words = made_up_words(rng, 60).split() + [rng.choice(["grunk", "blorp,"]) for _ in range(rude)]
        rows.append((i, " ".join(rng.sample(words, len(words))), int(rude > 0), rude))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, rude int")
    model = toxicity.learn(docs, docs.where("doc_id < 600"), label_col="label")
    out = toxicity.grade(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([r.toxic == (r.rude > 0) for r in out]) > 0.97
    mean = lambda a, b: np.mean([r.severity for r in out if a <= r.rude <= b])
    assert mean(0, 0) < 0.3 < mean(1, 3) < mean(7, 9)
    assert toxicity.grade(odd, model).where("toxic").count() == 0


def test_archives_give_back_every_payload(spark, tmp):
    pages = [(1, "http://a/x", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u\r\nv", "WARC/1.1\r\n\r\n\r\n0\r\n\r\n"), (5, "u", "<p>é</p>"), (6, "u", "äöü€" * 30000), (7, "u", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), tmp + "/w", segment=5000)
    got = {int(r.record_id.split(":")[-1][:-1]): r for r in warc.read_archives(spark, tmp + "/w").collect()}
    assert len(got) == 7
    for page, _, html in pages:
        data = (html or "").encode()
        first = {5: 1, 7: 1, 3: 2}.get(page)
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), warc.digest(data))
        assert got[page].record_type == ("revisit" if first else "response")
        assert got[page].refers_to == (f"<urn:page:{first}>" if first else None)
        assert first or hashlib.sha1(bytes(got[page].payload)).digest() == hashlib.sha1(data).digest()


def test_archives_keep_rows_whose_id_is_missing_or_repeats(spark, tmp):
    long = "made-up page " * 3000
    pages = [(1, "a", "one"), (2, "b", "one"), (2, "b", "two"), (2, "b", "one"), (3, "c", long), (3, "c", long), (3, "d", long),
             (None, "e", "one"), (None, "e", "three"), (None, None, "three"), (None, "e", "three"), (4, "f", "four")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(tmp + "/pages.parquet")
    rows = spark.read.parquet(tmp + "/pages.parquet")
    for least in (0, 1 << 20):
        warc.write_archives(rows, f"{tmp}/w{least}", least=least, segment=5000)
        got = warc.read_archives(spark, f"{tmp}/w{least}").withColumn("page", warc.page_of("record_id")).collect()
        texts = {r.record_id: bytes(r.payload).decode() for r in got if r.record_type == "response"}
        assert len({r.record_id for r in got}) == len(pages) and len(texts) == (len(pages) if least else 5)
        back = [(r.page or 0, texts[r.refers_to or r.record_id]) for r in got]
        assert sorted(back) == sorted((i or 0, html) for i, _, html in pages)
    out = queries.archived_pages(spark, tmp).collect()
    assert sorted(r.page_id or 0 for r in out) == sorted(i or 0 for i, _, _ in pages)
    assert {r.refers_to for r in out if r.page_id == 2} == {None, 1}


def test_leaks_equal_a_scan_of_all_windows(spark, odd):
    rng = random.Random(9)
    items = {i: made_up_words(rng, rng.randint(12, 40)) for i in range(12)} | {50: None, 51: "too short"}
    docs = {}
    for i in range(80):
        item = items[i % 12].split()
        part = {0: item, 1: item[1:], 2: item[: len(item) // 2], 3: []}[i % 4]
        docs[i] = " ".join(made_up_words(rng, rng.randint(0, 40)).split() + [w.upper() + "," for w in part] + made_up_words(rng, rng.randint(0, 40)).split())
    for i in range(60, 66):  # the item's halves change places
        items[i] = made_up_words(rng, 50)
        half = items[i].split()
        docs[i + 40] = " ".join([made_up_words(rng, 30), *half[25:], *half[:25], made_up_words(rng, 30)])
    runs = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    expected, first = set(), {}
    for d, text in docs.items():
        words = text.lower().replace(",", "").split()
        for i, item in items.items():
            w = (item or "").split()
            if len(w) >= 5 and any(len(runs(w) & s) >= 0.8 * len(runs(w) | s) for k in range(max(1, len(words) - len(w) + 1)) if (s := runs(words[k:k + len(w)]))):
                expected.add((d, i))
                alike = [len(runs(w) & s) / len(runs(w) | s) for k in range(max(1, len(words) - len(w) + 1)) for s in [runs(words[k:k + len(w)])]]
                first[d, i] = (round(max(alike), 9), alike.index(max(alike)))
    a = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    b = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.find_leaks(a, b).collect()
    assert {(r.doc, r.item) for r in found} == expected and len(expected) >= 20
    assert {(i + 40, i) for i in range(60, 66)} <= expected
    assert {(r.doc, r.item): (round(r.similarity, 9), r.first_word) for r in found} == first
    assert decontaminate.find_leaks(odd, b).count() == 0


def test_archives_are_read_plain_or_zipped_and_broken_ones_refused():
    plain = "".join(text + "\r\n\r\n" for text in warc.records(1, "u", "made-up page " * 50, warc.digest(b"made-up page " * 50), None, segment=300)).encode()
    found = [list(warc.parse(warc.opened(data))) for data in (plain, gzip.compress(plain), gzip.compress(plain[:400]) + gzip.compress(plain[400:]))]
    assert found[0] == found[1] == found[2] and len(found[0]) > 2
    with pytest.raises(ValueError):
        list(warc.parse(warc.opened(plain[:-10])))


def test_archives_of_other_crawlers_are_read(spark, tmp_path):
    """Made-up records as other tools write them."""
    def entry(kind, name, block, **more):
        lines = "".join(f"{k.replace('_', '-')}:{v}\r\n" for k, v in more.items())
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    chunks = b"4\r\nmade\r\n3\r\n-up\r\n0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nX-Name: caf\xe9\r\n\r\n"
    sha = lambda data: "sha1:" + warc.digest(data)
    one = [entry("warcinfo", "i", b"software: made-up\r\n"), entry("request", "q", b"GET / HTTP/1.1\r\n\r\n"), entry("metadata", "m", b"a: b"),
           entry("response", "chunked", head + chunks, WARC_Payload_Digest=sha(b"made-up")),
           entry("response", "digest-of-chunks", head + chunks, WARC_Payload_Digest=sha(chunks)),
           entry("response", "already-joined", head + b"made-up", WARC_Payload_Digest=sha(b"made-up")),
           entry("response", "no-digest", b"HTTP/1.0 200 OK\nServer: x\n\nmade-up"), entry("response", "cut", head + chunks[:12], WARC_Payload_Digest=sha(b"made-up"), WARC_Truncated="length"),
           entry("request", "long", b"GET /", WARC_Segment_Number=1), entry("revisit", "again", b"", WARC_Refers_To="<chunked>")]
    two = [entry("continuation", "long2", b" HTTP/1.1", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<long>", WARC_Segment_Total_Length=14), entry("resource", "file", b"made-up", WARC_Payload_Digest="md5:0")]
    (tmp_path / "crawl-1.warc").write_bytes(b"".join(one))
    (tmp_path / "crawl-2.warc.gz").write_bytes(b"".join(map(gzip.compress, two)))
    found = {r.record_id[1:-1]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert set(found) == {"chunked", "digest-of-chunks", "already-joined", "no-digest", "cut", "again", "file"}
    assert (found["again"].refers_to, found["again"].payload, found["again"].payload_bytes) == ("<chunked>", None, None)
    for name in set(found) - {"again", "cut"}:
        assert (bytes(found[name].payload), found[name].payload_digest) == (b"made-up", warc.digest(b"made-up"))
    assert bytes(found["cut"].payload) == chunks[:12]


def test_long_texts_are_read_in_pieces(monkeypatch):
    rng = random.Random(10)
    texts = ["", "\n", "a"] + ["".join(rng.choice("ab c.d\n1!é?") for _ in range(rng.randint(0, 400))) for _ in range(60)]
    features = line_quality.line_features(texts)
    prints = [fingerprint(t) for t in texts]
    monkeypatch.setattr(line_quality, "PIECE", 7)
    monkeypatch.setattr(rolling, "PIECE", 7)
    monkeypatch.setattr(simhash_dedup, "PIECE_BYTES", 7)
    assert all(np.array_equal(a, b) for a, b in zip(features, line_quality.line_features(texts)))
    assert [simhash_dedup.fingerprint(t, 3) % (1 << 64) for t in texts] == prints
