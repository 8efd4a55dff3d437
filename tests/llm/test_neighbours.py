"""Nearest vectors where lengths differ and ids repeat."""

import numpy as np
from pyspark.sql import functions as F

from castwork.llm.neighbours import nearest


def test_each_length_is_searched_and_repeated_ids_count_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4 if i % 10 else 7).tolist()) for i in range(300)]
    rows += [(20, [9.0] * 7), (20, [9.0] * 4), (21, rows[21][1]), (None, [1.0] * 4)]
    least = {}
    for i, v in rows[:-1]:
        least[i] = min(v, least.get(i, v))
    expected = []
    for i, v in least.items():
        if i % 5 == 0:
            far = sorted((float(np.linalg.norm(np.subtract(v, w))), j) for j, w in least.items() if j != i and len(w) == len(v))
            expected += [(i, rank, j) for rank, (_, j) in enumerate(far[:3], 1)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, k=3, shard_rows=60)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == sorted(expected)
