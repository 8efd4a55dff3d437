"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: Documents without an id sort before all others and are joined under this one.
NO_ID = -(1 << 63)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    The written table cuts the lineage, survives lost executors, and tells the
    planner its true size, so only sides measured as small are broadcast.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def doc_key(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def real_id(column: str) -> Column:
    """An id as it was given, null where it was missing."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def keep_share(id_col: str, rows: int, total: int) -> Column:
    """About ``rows`` of ``total`` rows, picked by a hash of the id so that reruns agree."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) < int(min(1.0, rows / max(total, 1)) * (1 << 30))


def by_bytes(batches, column: str, most: int):
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
