import random

import corpus_pipeline


def test_all_stages_on_the_small_tables(spark, sf001):
    before = spark.read.parquet(f"{sf001}/documents.parquet")
    after = corpus_pipeline.run(spark, sf001)
    assert set(before.columns) < set(after.columns)
    kept = after.select("doc_id", "lang", "source").exceptAll(before.select("doc_id", "lang", "source"))
    assert kept.count() == 0
    assert 0 < after.count() < before.count()


def test_each_stage_on_rows_with_missing_and_repeated_values(spark, sf001):
    """Texts are made-up words; ``doc`` and ``size`` are extra columns named like the stages' own."""
    rng = random.Random(1)
    text = lambda n=80: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    copied, leak = text(), spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 60").first().text
    rows = [(1, copied), (2, copied), (None, copied), (3, text()), (3, text()), (None, text()), (None, text()), (4, None), (5, ""), (6, "x " * 200_000)]
    rows += [(7, text())] * 3 + [(None, leak), (8, text(20) + " " + leak)]
    docs = spark.createDataFrame([(i, t, None, "s" if i else None, len(t or ""), "x", "y") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, doc string, size string").repartition(3)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        kept[name] = sorted((r.doc_id or 0, r.text or "") for r in out.select("doc_id", "text").collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), sf001).count() == 0
    plain = sorted((i or 0, t or "") for i, t in rows)
    blank = [(4, "")]  # of the two texts without words
    assert kept["simhash near-dedup"] == sorted({p for p in plain if p not in [(2, copied), (0, copied), (5, "")]} | set(blank))
    assert kept["benchmark decontamination"] == [p for p in plain if leak not in p[1]]
    assert [i for i, _ in kept["suffix-array dedup"]] == [i for i, _ in plain]
