"""Nearest neighbours of many query vectors through one vantage-point tree per shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import doc_key, stored

LEAF = 64
SLACK = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of each row of ``a`` from each row of ``b``, in double precision."""
    out = np.empty((len(a), len(b)))
    step = max(1, (1 << 20) // max(1, b.size))
    for i in range(0, len(a), step):
        gap = a[i:i + step, None, :] - b[None, :, :]
        out[i:i + step] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
    return out


class Tree:
    """Vectors split by their distance from a vantage point, half inside and half outside.

    A half is passed over when the triangle inequality shows that all of it is farther
    than the k-th best so far. ``relax`` multiplies that bound: at 1 the search is
    exact, above 1 it passes over more and may miss a few.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        far = distances(self.vectors[rows], self.vectors[rows[:1]])[:, 0]
        point = rows[np.argmax(far)]
        away = distances(self.vectors[rows], self.vectors[point][None])[:, 0]
        order = np.argsort(away, kind="stable")
        halves = []
        for half in np.array_split(order, 2):
            halves.append((away[half[0]], away[half[-1]], self._build(rows[half])))
        return point, halves

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest rows with other ids than the queries' own."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if not isinstance(node, tuple):
                far = distances(queries[active], self.vectors[node])
                far[self.ids[node][None, :] == own[active][:, None]] = np.inf
                far = np.concatenate([best[active], far], axis=1)
                ids = np.concatenate([found[active], np.broadcast_to(self.ids[node], (len(active), len(node)))], axis=1)
                order = np.lexsort((ids, far), axis=1)[:, :k]
                best[active], found[active] = np.take_along_axis(far, order, 1), np.take_along_axis(ids, order, 1)
                return
            point, halves = node
            away = distances(queries[active], self.vectors[point][None])[:, 0]
            gaps = [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in halves]
            near = ((gaps[0] > gaps[1]) | ((gaps[0] == gaps[1]) & (away > halves[1][0]))).astype(int)
            for chosen in (near, 1 - near):
                for side, (_, _, below) in enumerate(halves):
                    within = gaps[side] * relax <= best[active, k - 1] * (1 + SLACK) + SLACK
                    visit(below, active[(chosen == side) & within])

        visit(self.root, np.arange(len(queries)))
        return best, found


def _search(k: int, relax: float, block: int):
    """Rows of a shard come first with its vectors, then with the queries."""
    def answer(tree, own, queries):
        best, found = tree.search(own, queries, k, relax)
        some = np.isfinite(best)
        return pa.record_batch([np.repeat(own, some.sum(1)), found[some], best[some]], names=["query_id", "vec_id", "score"])

    def run(batches):
        shard, ids, vectors, tree = None, [], [], None
        for batch in batches:
            shards, asks, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = batch.column(3)
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(shards)]):
                if shards[a] != shard:
                    shard, ids, vectors, tree = shards[a], [], [], None
                rows = np.array(values.slice(a, b - a).to_pylist(), np.float64)
                if not asks[a]:
                    ids.append(keys[a:b])
                    vectors.append(rows)
                    continue
                if tree is None and ids:
                    once, row = np.unique(np.concatenate(ids), return_index=True)
                    tree = Tree(once, np.concatenate(vectors)[row])
                for i in range(0, b - a if tree else 0, block):
                    yield answer(tree, keys[a + i:min(b, a + i + block)], rows[i:i + block])
    return run


def nearest(vectors: DataFrame, is_query, k: int = 10, relax: float = 1.0, shard_rows: int = 8192,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank, vec_id, score.

    Rows are dealt to shards of about ``shard_rows`` by a hash of the id. A task holds one
    shard's tree and streams the queries past it in blocks, so memory does not grow with
    either; each query keeps at most ``k`` rows a shard. Distances are Euclidean, ties go to
    the smaller id. Null, empty and zero vectors and those with null or non-finite
    parts take no part, nor do rows without an id. Of rows that share an id the one with the
    least vector counts. Vectors are compared with those of their own length.
    """
    value = F.col(vector_col).cast("array<double>")
    clean = vectors.select(doc_key(id_col).alias("id"), value.alias("v"), is_query.alias("ask")).where(
        F.col(id_col).isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    clean = stored(clean, "vectors")
    repeated = stored(clean.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")  # only their vectors move
    clean = clean.join(repeated, "id", "left_anti").unionByName(
        clean.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("v", "ask")).alias("r")).select("id", "r.*"))
    # each length has shards of its own, numbered on from those of shorter vectors
    sizes = [(r["n"], math.ceil(r["count"] / shard_rows)) for r in clean.groupBy(F.size("v").alias("n")).count().orderBy("n").collect()]
    first, shards = {}, 0
    for length, count in sizes:
        first[length] = (shards, count)
        shards += count
    if not shards:
        return clean.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = F.create_map(*(x for n, (at, count) in first.items() for x in (F.lit(n), F.struct(F.lit(at).alias("at"), F.lit(count).alias("count")))))
    clean = clean.withColumn("own", F.element_at(lengths, F.size("v")))
    held = clean.select((F.col("own.at") + F.pmod(F.xxhash64("id"), F.col("own.count"))).cast("int").alias("shard"), F.lit(False).alias("query"), "id", "v")
    asked = clean.where("ask").select(F.explode(F.sequence(F.col("own.at"), F.col("own.at") + F.col("own.count") - 1)).alias("shard"), F.lit(True).alias("query"), "id", "v")
    found = (
        held.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "query", "id")
        .mapInArrow(_search(k, relax, 1024), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
