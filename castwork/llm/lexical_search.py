"""Ranked search for many queries by Block-Max MaxScore over sharded posting lists.

Documents are dealt to shards that hold a bounded number of postings. A shard keeps a
compact list for each term, in blocks with the highest score that any posting in
them adds. Per query, the lists whose highest scores together can't lift a document over the
k-th best score so far are not essential: documents are found through the other lists only.
For each document found, the block maxima of the lists left out show whether it can still
win; only then are those blocks decoded. The best of all shards are merged.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import doc_key, real_id, stored

#: Letters and digits of ASCII, A-Z as a-z; every other ASCII character parts terms, all else belongs to them.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
PIECE = 1 << 20
BLOCK = 128
WINDOW = 4096
#: Under this term a document's row holds its number of terms.
LENGTH = ""
POSTINGS = "doc long, row long, term string, tf long, n long"


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term, read in pieces that end between terms."""
    found, at, folded = Counter(), 0, text.translate(FOLD)
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        found.update(folded[at:end].split())
        at = end
    return found


def _count(batches):
    """One row for each term of a text, and one for its length."""
    def packed(rows, terms, tfs, lengths):
        sizes = [len(t) for t in terms]
        return pa.record_batch([
            *(np.repeat(np.array([r[i] for r in rows], np.int64), sizes) for i in range(2)),
            pa.array([t for part in terms for t in part], pa.binary()).cast(pa.string()),
            np.concatenate(tfs), np.repeat(np.array(lengths, np.int64), sizes)], names=["doc", "row", "term", "tf", "n"])

    for batch in batches:
        rows, terms, tfs, lengths, size = [], [], [], [], 0
        for doc, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "row", "text"))):
            found = term_counts(text or b"")
            if not found:
                continue
            n = found.total()
            found[LENGTH.encode()] = n
            rows.append((doc, row))
            terms.append(list(found))
            tfs.append(np.fromiter(found.values(), np.int64, len(found)))
            lengths.append(n)
            size += len(found)
            if size >= PIECE // 4:
                yield packed(rows, terms, tfs, lengths)
                rows, terms, tfs, lengths, size = [], [], [], [], 0
        if rows:
            yield packed(rows, terms, tfs, lengths)


def gain(tf, m):
    """What one unit of a term's weight is worth in a document: whole numbers only."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


def _narrow(x: np.ndarray) -> np.ndarray:
    return x.astype(np.min_scalar_type(int(x.max(initial=0))))


class Postings:
    """A term's documents in ascending order, as small offsets from the first of each block."""

    def __init__(self, doc: np.ndarray, tf: np.ndarray, m: np.ndarray, weight: int):
        cuts = np.arange(0, len(doc), BLOCK)
        self.first, self.last = doc[cuts], doc[np.append(cuts[1:], len(doc)) - 1]
        self.offset = _narrow(doc - np.repeat(self.first, BLOCK)[:len(doc)])
        self.tf, self.m, self.weight = _narrow(tf), _narrow(m), weight
        self.most = np.maximum.reduceat(gain(tf, m), cuts) * weight
        self.bound = int(self.most.max())

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all postings in the given blocks."""
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[at < len(self.offset)]
        doc = self.first[at // BLOCK] + self.offset[at]
        return doc, gain(self.tf[at].astype(np.int64), self.m[at].astype(np.int64)) * self.weight


class Shard:
    """Posting lists of one part of the documents, numbered from 0 in the order in which ties are broken."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, weight: np.ndarray):
        self.size = int(doc.max(initial=-1)) + 1
        order = np.lexsort((doc, term))
        cuts = np.flatnonzero(np.diff(term[order], prepend=-1))
        self.lists = {int(term[p[0]]): Postings(doc[p], tf[p], m[p], int(weight[p[0]])) for p in np.split(order, cuts[1:])} if len(doc) else {}

    def search(self, terms: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, best first, among those with a score above 0."""
        lists = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda x: x.bound)
        bounds = np.cumsum([x.bound for x in lists])
        best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for start in range(0, self.size, WINDOW):
            spare = int(np.searchsorted(bounds, least, "right"))  # lists that can't win without others
            if spare == len(lists):
                break
            total = np.zeros(min(WINDOW, self.size - start), np.int64)
            for x in lists[spare:]:
                doc, score = x.decode(np.arange(np.searchsorted(x.last, start), np.searchsorted(x.first, start + len(total))))
                inside = (doc >= start) & (doc < start + len(total))
                total[doc[inside] - start] += score[inside]
            doc = np.flatnonzero(total)
            total, doc = total[doc], doc + start
            place = [np.searchsorted(x.last, doc) for x in lists[:spare]]
            hopes = []
            for x, b in zip(lists, place):
                held = np.minimum(b, len(x.last) - 1)
                hopes.append(np.where((b < len(x.last)) & (x.first[held] <= doc), x.most[held], 0))
            hope = total + sum(hopes) if hopes else total
            for i in range(spare - 1, -1, -1):
                kept = hope > least
                doc, total, hope = doc[kept], total[kept], hope[kept]
                place, hopes = [b[kept] for b in place[:i + 1]], [h[kept] for h in hopes[:i + 1]]
                asked = np.unique(place[i][hopes[i] > 0])
                found, score = lists[i].decode(asked)
                at = np.minimum(np.searchsorted(found, doc), max(len(found) - 1, 0))
                real = np.where(found[at] == doc, score[at], 0) if len(found) else np.zeros(len(doc), np.int64)
                total, hope = total + real, hope - hopes[i] + real
            won = total > least
            best, scores = np.append(best, doc[won]), np.append(scores, total[won])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            least = int(scores[-1]) if len(best) == k else 0
        return best, scores


def _search(k: int):
    """Rows of a shard come first with its postings by document, then with the queries' terms by query."""
    def run(batches):
        shard, held, names, index, docs, query, asked = None, [], {}, None, None, None, []

        def answer():
            best, scores = index.search(asked, k)
            return pa.record_batch([np.full(len(best), query), docs[best], scores], names=["query", "doc", "score"])

        def built():
            table = pa.Table.from_batches(held)
            doc, row, tf, m, weight = (table[c].to_numpy() for c in ("doc", "row", "tf", "m", "weight"))
            codes = table["term"].combine_chunks().dictionary_encode()
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (row[1:] != row[:-1])
            return ({t: i for i, t in enumerate(codes.dictionary.to_pylist())}, doc[new],
                    Shard(np.cumsum(new) - 1, codes.indices.to_numpy(), tf, m, weight))

        for batch in batches:
            shards, asks, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "ask", "doc"))
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0) | (asks[1:] & (np.diff(keys) != 0))) + 1
            for a, b in zip([0, *edges], [*edges, len(shards)]):
                if asked and (shards[a] != shard or not asks[a] or keys[a] != query):
                    yield answer()
                    asked = []
                if shards[a] != shard:
                    shard, held, index = shards[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                if index is None and held:
                    names, docs, index = built()
                    held = []
                query = keys[a]
                if index:
                    asked.extend(names[t] for t in batch.column("term").slice(a, b - a).to_pylist() if t in names)
        if asked:
            yield answer()
    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", shard_postings: int = 1 << 19) -> DataFrame:
    """The ``k`` documents that answer each query best: query, rank (from 1), doc, score.

    Terms are runs of ASCII letters and digits, A-Z lower-cased, and of all characters beyond
    ASCII. Rare terms weigh more, and repeats count for less in long documents; scores
    are whole numbers, equal ones go to the smaller id, and none is 0. Null texts hold no terms.
    Every row of ``docs`` counts as a document, so repeated rows rank side by side; ids that are
    missing come first. Query rows that share an id are one query with the terms of all.
    """
    def counted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count, POSTINGS)

    asks = stored(queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).alias("text"))
                  .withColumn("row", F.monotonically_increasing_id()), "queries")
    first = asks.groupBy("query").agg(F.min("row").alias("doc"))
    same = asks.join(first, asks["query"].eqNullSafe(first["query"])).select("doc", "row", "text")
    asked = stored(counted(same).where(F.col("term") != LENGTH).select("doc", "term").distinct(), "query-terms")
    # written, so that its size is known before documents are read
    wanted = stored(asked.select("term").unionByName(docs.sparkSession.createDataFrame([(LENGTH,)], "term string")).distinct(), "wanted-terms")

    texts = docs.select(doc_key(id_col).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    found = stored(counted(texts).join(wanted, "term", "left_semi"), "postings")
    terms = found.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    whole = terms.where(F.col("term") == LENGTH).first()
    count, length = (whole["df"], whole["total"]) if whole else (0, 1)
    rarity = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1)))
    weights = stored(terms.where(F.col("term") != LENGTH).select("term", "df", rarity.alias("weight")).where("weight > 0"), "weights")
    shards = max(1, -(-(weights.agg(F.sum("df")).first()[0] or 0) // shard_postings))
    held = found.join(weights, "term").select(
        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("ask"), "doc", "row", "term", "tf",
        F.expr(f"50 + (50 * n * {count}L) div {length}L").alias("m"), "weight")
    none = F.lit(0).cast("long")
    every = asked.join(weights, "term").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("ask"), "doc", none.alias("row"), "term",
        none.alias("tf"), none.alias("m"), "weight")
    best = (
        held.unionByName(every).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "ask", "doc", "row")
        .mapInArrow(_search(k), "query long, doc long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(first.select("query", F.col("doc").alias("number")).withColumnRenamed("query", "name"), F.col("query") == F.col("number")).select(
        F.col("name").alias("query"), "rank", real_id("doc"), "score")
