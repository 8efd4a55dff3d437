"""Reconciling snapshot broadcasters against the user dimension.

Keys are exact text: ``2`` and ``02`` differ and ``''`` is a key. NULL fact
keys count as ``''``. Both sides are reduced to distinct keys and tagged,
then one aggregation over the union answers every question at once (missing,
matched, and the three counts). That costs a single shuffle of partially
aggregated keys, so a broadcaster that fills a third of all snapshot rows
collapses to one row per map task before anything moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SNAPSHOT_KEY, USER_KEY

FACT = 1
DIMENSION = 2


def without_header_rows(snapshots: DataFrame) -> DataFrame:
    """Drop run-file header lines that a plain tab-split load stored as rows."""
    return snapshots.where(F.coalesce(F.col(SNAPSHOT_KEY), F.lit("")) != F.lit(SNAPSHOT_KEY))


def fact_keys(snapshots: DataFrame, columns=(SNAPSHOT_KEY,)) -> DataFrame:
    """Key columns of every snapshot row except header rows, NULL as ''."""
    rows = without_header_rows(snapshots)
    return rows.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def dimension_keys(users: DataFrame, columns=(USER_KEY,), as_columns=None) -> DataFrame:
    """Key columns of the dimension, renamed to the fact-side names."""
    as_columns = as_columns or columns
    return users.select([F.col(c).alias(a) for c, a in zip(columns, as_columns)])


def select_by_position(df: DataFrame, positions) -> DataFrame:
    """Columns picked by 0-based index, in the order given."""
    return df.select([df.columns[i] for i in positions])


def distinct_keys(df: DataFrame) -> DataFrame:
    return df.distinct()


def tagged_keys(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per distinct key of either side with ``side`` = bit 1 for
    fact, bit 2 for dimension. Columns are matched by position."""
    cols = fact.columns
    dim = dimension.toDF(*cols)
    both = fact.select(*cols, F.lit(FACT).alias("side")).unionByName(
        dim.select(*cols, F.lit(DIMENSION).alias("side")))
    return both.groupBy(*cols).agg(F.bit_or("side").alias("side"))


def missing_keys(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct fact keys that are not dimension keys (a null-safe anti join)."""
    return tagged_keys(fact, dimension).where(F.col("side") == FACT).drop("side")


def keys_except(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact keys minus those on both sides: the same set as ``missing_keys``."""
    return missing_keys(fact, dimension)


def keys_intersect(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct keys present on both sides."""
    return tagged_keys(fact, dimension).where(F.col("side") == F.lit(FACT | DIMENSION)).drop("side")


def key_coverage(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row: distinct dimension keys, distinct fact keys, and fact keys
    without a dimension key."""
    tagged = tagged_keys(fact, dimension)
    side = F.col("side")
    return tagged.agg(
        F.count_if((side.bitwiseAND(F.lit(DIMENSION))) != 0).alias("dimension_keys"),
        F.count_if((side.bitwiseAND(F.lit(FACT))) != 0).alias("fact_keys"),
        F.count_if(side == F.lit(FACT)).alias("missing_keys"),
    )


def approx_key_coverage(fact: DataFrame, dimension: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct dimension and fact keys from HyperLogLog++ sketches.

    Both sides go through one aggregation; only fixed-size sketches move
    between tasks, never the keys.
    """
    key = fact.columns[0]
    both = fact.select(F.col(key).alias("k"), F.lit(FACT).alias("side")).unionByName(
        dimension.select(F.col(dimension.columns[0]).alias("k"), F.lit(DIMENSION).alias("side")))
    return both.agg(
        F.approx_count_distinct(F.when(F.col("side") == DIMENSION, F.col("k")), rsd)
        .cast("double").alias("dimension_keys_est"),
        F.approx_count_distinct(F.when(F.col("side") == FACT, F.col("k")), rsd)
        .cast("double").alias("fact_keys_est"),
    )


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
