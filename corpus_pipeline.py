"""Turn a folder of raw documents into a training corpus, stage by stage.

    corpus_pipeline.run(spark, "/data/tables")

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept. Its
result is written to the cluster's shared folder and read again, so a lost executor
or a later failure never repeats earlier stages. The folder also holds the tables
``labels`` (document quality) and ``benchmark`` (texts that must not be trained on).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwork.llm import decontaminate, line_quality, mixing, simhash_dedup, suffix_dedup
from castwork.llm.tables import stored
from castwork.sources.tables import read_table

#: Sources in code point order weigh 5, 2, 1, 5, ... in the finished mix.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def row_key() -> Column:
    """Tells documents apart whose id is missing or repeats."""
    return F.xxhash64("doc_id", "text")


def short_key(key: Column) -> Column:
    """Half of a row's key, which together with its id names the row."""
    return F.shiftright(key, 32).cast("int")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the line model finds good."""
    model = line_quality.learn(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.score(docs, model).where("predicted = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Documents without an id come last in their group. Of rows alike in id and text one stays.
    Null and blank texts are near-duplicates of one another."""
    found = simhash_dedup.near_duplicates(docs.select(row_key().alias("row"), "text"), id_col="row", words=3, distance=2)
    groups = found.groupBy("doc").agg(F.min("component").alias("component"), F.count("*").alias("times"))
    rows = stored(groups.join(docs.select(row_key().alias("doc"), "doc_id").distinct(), "doc"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc")
    first = rows.groupBy("component").agg(F.min_by("doc", order).alias("doc"))

    def listed(part: DataFrame, name: str) -> DataFrame:
        return stored(part.select(F.col("doc_id").alias("id"), short_key(F.col("doc")).alias("key")), name)

    def same(part: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(part["id"]) & (short_key(row_key()) == part["key"])
    # the lists name the few rows that go or repeat, so that most texts need not move
    gone = listed(rows.join(first, "doc", "left_anti").unionByName(rows.where("times > 1")), "not-kept-as-they-are")
    often = listed(rows.join(first, "doc", "left_semi").where("times > 1"), "kept-once")
    return docs.join(gone, same(gone), "left_anti").unionByName(docs.join(often, same(often), "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds.

    Every document stays, if only with what is its own; null texts stay null. A character cut in half goes."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, keep=[*others, F.col("text").isNull().alias("text")], characters=True)
    whole = cut.select(*(F.col("row")[c].alias(c) for c in others), F.when(~F.col("row")["text"], F.col("kept").cast("string")).alias("text"))
    return whole.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    texts = docs.select(row_key().alias("row"), "text")
    leaks = stored(decontaminate.find_leaks(texts, read_table(spark, sf_dir, "benchmark"), id_col="row").select("doc").distinct(), "leaks")
    return docs.join(leaks, row_key() == leaks["doc"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix takes; ``copies`` says how often a document is to be repeated."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
