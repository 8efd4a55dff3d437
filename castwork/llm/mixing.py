"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source is filled by taking the documents whose
hash lies below a threshold. The thresholds come from histograms: tokens are
summed by source and hash bucket, the bucket in which the budget runs out is cut
into finer buckets, and so on until it holds a single hash. Only sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

HASH_BITS = 60
BUCKET_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Share the total size by weight, none above ``most`` times a source's size.

    ``sizes`` holds (source, source_size), one row per source. Weights repeat over the
    sources in code point order, null last. What a capped source can't take goes to the
    others by weight: sources are capped in order of size per weight, and the first
    level that no open source exceeds is the right one.
    """
    n = len(weights)
    ranked = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "place")
    every = Window.partitionBy()
    weighed = (
        sizes.withColumn("place", F.row_number().over(ranked))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("place") - 1, F.lit(n)) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    above = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        weighed.withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(above), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, source_col: str = "source",
                size: Column | None = None, key: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    A source whose target is above its size is taken whole as often as fits, then
    once more in part. ``key`` names the columns that fix a document's hash; rows alike
    in all of them are taken together. The sum taken from a source misses its target by
    half its boundary document at most. Null sources are a source of their own; texts
    without words have no size and no copies beyond those of their source. ``docs`` may have any
    other columns but ``_mix`` and ``_hash``; those named like a result are replaced.
    """
    key = key or ["doc_id", "text"]
    size = size if size is not None else count_words(F.col("text"))
    sized = docs.select(
        *(F.col(c) for c in docs.columns if c not in ("size", "source_size", "target", "copies")), size.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *key), 64 - HASH_BITS).alias("_hash"))
    slim = stored(sized.select(F.col(source_col).alias("source"), "size", "_hash"), "sizes")
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    # what is left to fill after whole copies, and the hash range in which it runs out
    state = stored(targets.withColumn("whole", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)))
                   .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
                   .withColumn("low", F.lit(0).cast("long")), "targets")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        width = 1 << (shift + BUCKET_BITS)
        old = state.select(F.col("source").alias("s"), "low", "left")
        inside = slim.join(old, F.col("source").eqNullSafe(F.col("s")) & (F.col("_hash") >= F.col("low")) & (F.col("_hash") < F.col("low") + width))
        sums = inside.groupBy("source", "low", "left", F.shiftright("_hash", shift).alias("bucket")).agg(F.sum("size").alias("tokens"))
        run = Window.partitionBy("source").orderBy("bucket")
        cut = (
            sums.withColumn("before", F.sum("tokens").over(run) - F.col("tokens"))
            .where((F.col("before") <= F.col("left")) & (F.col("tokens") > 0))
            .groupBy("source").agg(F.max_by(F.struct("bucket", "before", "tokens"), "bucket").alias("b"))
            .select(F.col("source").alias("s"), "b")
        )
        state = stored(
            state.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("low", F.coalesce(F.shiftleft("b.bucket", shift), "low"))
            .withColumn("left", F.col("left") - F.coalesce("b.before", F.lit(0)))
            .withColumn("last", F.coalesce("b.tokens", F.lit(0)))
            .select("source", "source_size", "target", "whole", "left", "low", "last"), "thresholds")
    # the boundary document is taken if that brings the sum nearer to the target
    limits = state.select(F.struct("source", "source_size", "target", "whole",
                                   (F.col("low") + F.when(F.col("left") * 2 > F.col("last"), 1).otherwise(0)).alias("limit")).alias("_mix"))
    copies = (F.col("_mix.whole") + F.when(F.col("_hash") < F.col("_mix.limit"), 1).otherwise(0)).cast("int")
    return sized.join(limits, F.col(source_col).eqNullSafe(F.col("_mix.source"))).select(
        *(F.col(c) for c in sized.columns if c != "_hash"), "_mix.source_size", "_mix.target", copies.alias("copies"))
