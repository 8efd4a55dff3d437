"""Find benchmark items copied into documents, with DataFrame functions only.

1. Windows: a stretch of words as long as an item is a window if enough of its shingles
   are in items of that length for the similarity asked for, in whatever order. Of
   equally similar stretches the first ends in a shared shingle or starts the text, so
   only those are tried.
2. Each distinct window and item gets a 64-bit SimHash over its shingles. The bits are
   split into one block more than the radius, so two fingerprints within the radius
   agree in at least one whole block; equal blocks make a candidate.
3. Candidates within the radius are compared exactly by weighted Jaccard similarity,
   a shingle weighing as often as it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import doc_key, real_id, stored

SHINGLE = 5
#: Texts at similarity 0.8 differ in 10 of 64 bits on average, in over 20 once in thousands.
RADIUS = 20


def shingles(text: Column) -> Column:
    """The text's number of words, and the hash of every run of SHINGLE words in it.

    Words are lower-case runs of letters and digits. They are bound to a lambda's variable,
    so that the text is split once and not once a shingle."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))
        return F.struct(F.size(w).alias("n"), F.when(F.size(w) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>")).alias("s"))
    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def simhash(hashes: Column) -> Column:
    """Each of 64 bits is set if more than half of the hashes have it."""
    def bit(b: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.shiftright(h, b).bitwiseAND(F.lit(1)) == 1))
        return F.shiftleft((ones * 2 > F.size(hashes)).cast("long"), b)
    return reduce(Column.bitwiseOR, map(bit, range(64)))


def blocks(fingerprint: Column) -> Column:
    edges = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def window_starts(similarity: float) -> Column:
    """Where windows for items of ``n`` words start in a text of ``own`` shingles, of which those ``at`` are shared."""
    size = F.col("n") - (SHINGLE - 1)
    least = F.ceil((size + F.least(size, F.col("own"))) * (similarity / (1 + similarity)) - 1e-6).cast("int")
    ends = F.filter("at", lambda end, i: end - F.get("at", i + 1 - F.greatest(least, F.lit(1))) < size)
    return F.array_distinct(F.transform(ends, lambda end: F.greatest(end - size + 1, F.lit(0))))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item it holds: doc, item, similarity, first_word, n_words.

    Texts are compared as lower-case letters and digits. The row gives the most similar
    window, the first one of equals. Null texts hold nothing, and items under five words have
    no shingle and match nothing. Repeated items are compared once and reported each.
    """
    known = stored(items.select(F.col(item_id_col).alias("item"), shingles(F.col(item_text_col)).alias("t")).select("item", "t.*").where(F.size("s") > 0)
                   .withColumn("text_key", F.xxhash64("n", "s")), "items")
    targets = known.dropDuplicates(["text_key"]).drop("item")
    wanted = targets.select("n", F.explode("s").alias("h")).distinct()

    hashed = docs.select(doc_key(id_col).alias("doc"), F.xxhash64(text_col).alias("row"), shingles(F.col(text_col)).alias("t"))
    hits = (
        hashed.select("doc", "row", F.size("t.s").alias("own"), F.posexplode("t.s").alias("pos", "h")).join(wanted, "h")
        .groupBy("doc", "row", "own", "n").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    )
    windows = stored(hits.select("doc", "row", "n", F.explode(window_starts(similarity)).alias("start")), "windows")
    cut = stored(
        hashed.join(windows, ["doc", "row"]).select("doc", "start", "n", F.slice("t.s", F.col("start") + 1, F.col("n") - (SHINGLE - 1)).alias("s"))
        .withColumn("window_key", F.xxhash64("n", "s")), "window-texts")

    sides = []
    for side, key in ((cut.select("window_key", "n", "s").dropDuplicates(["window_key"]), "window_key"), (targets, "text_key")):
        printed = side.select(key, "n", simhash(F.col("s")).alias("fp"))
        sides.append(printed.select(key, "n", "fp", F.explode(blocks(F.col("fp"))).alias("at")))
    a, b = (x.alias(name) for x, name in zip(sides, "ab"))
    near = a.join(b, F.expr(f"a.n = b.n AND a.at = b.at AND bit_count(a.fp ^ b.fp) <= {RADIUS}")).select("window_key", "text_key").distinct()

    def weights(side: DataFrame, key: str) -> DataFrame:
        return side.select(key, F.size("s").alias(f"{key}_size"), F.explode("s").alias("h")).groupBy(key, f"{key}_size", "h").agg(F.count("*").alias(f"{key}_n"))
    shared = (
        near.join(weights(cut.select("window_key", "s").dropDuplicates(["window_key"]), "window_key"), "window_key")
        .join(weights(targets, "text_key"), ["text_key", "h"])
        .groupBy("window_key", "text_key", "window_key_size", "text_key_size").agg(F.sum(F.least("window_key_n", "text_key_n")).alias("both"))
        .withColumn("similarity", F.col("both") / (F.col("window_key_size") + F.col("text_key_size") - F.col("both")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("similarity", F.col("start").alias("first_word"), F.col("n").alias("n_words")), F.struct("similarity", -F.col("start")))
    return (
        cut.select("doc", "start", "n", "window_key").join(shared.select("window_key", "text_key", "similarity"), "window_key")
        .join(known.select("item", "text_key"), "text_key")
        .groupBy("doc", "item").agg(best.alias("b")).select(real_id("doc"), "item", "b.*")
    )
