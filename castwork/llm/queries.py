"""The corpus operators applied to whole tables of a data folder.

Each job takes a session and a folder of ``<name>.parquet`` tables and returns one
row per document, vector or page with the figures a data team tracks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import decontaminate, language_mix, lexical_search, line_quality, mixing, neighbours, personal_data, simhash_dedup, suffix_dedup, token_counts, toxicity, warc

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def remainder(column: str, by: int):
    """A fixed split of the rows: the CRC-32 of the id's text modulo ``by``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % by


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = language_mix.learn(docs.where(~F.col("held_out")))
    return language_mix.identify(docs, model, keep=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that came earlier are cut."""
    cut = suffix_dedup.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select(F.col("doc").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer of ``TOKENIZER_DIR``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = line_quality.learn(docs, labels.where(remainder("doc_id", 3) != 1))
    return line_quality.score(docs, model).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.grade(docs, toxicity.learn(docs, read_table(spark, sf_dir, "labels"))).select("doc_id", "severity", "toxic")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    back = warc.round_trip(read_table(spark, sf_dir, "pages"))
    return back.select(warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       warc.page_of("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    found = decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "first_word", "n_words")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents closest in words to every benchmark item."""
    found = lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of exact finds, and the places of all."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select(F.col("doc").alias("doc_id"), *map(count, personal_data.KINDS), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
