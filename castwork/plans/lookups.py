"""Decoding landed lookups and refreshing the user dimension from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import lookups as L
from ..operators import reconcile as R
from ..schemas import USER_COLUMNS, USER_SCHEMA
from ..session import work_dir
from ..sources import files
from ..sources.tables import read_or_empty, read_table, settled
from ..sources.tsv import read_tsv, write_tsv
from .reconcile import find_missing_broadcasters


def parse_lookup_responses(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """One profile row per usable landed lookup response. Undecodable ones go to ``rejects_dir``,
    by default a new folder, with the requested id, the time and the reason."""
    landed = read_table(spark, data_dir, "user_lookups")
    L.lookup_rejects(landed).write.mode("errorifexists").parquet(rejects_dir or work_dir(spark, "lookup-rejects"))
    return L.parse_lookup_responses(landed)


def quarantine_bad_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lookups that cannot be decoded into a profile, with the reason."""
    return L.lookup_rejects(read_table(spark, data_dir, "user_lookups"))


def dedupe_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest usable profile per requested user id."""
    return L.earliest_profiles(read_table(spark, data_dir, "user_lookups"))


def _requested(spark, data_dir):
    return read_table(spark, data_dir, "api_requests").select("user_id")


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested user id with its first usable profile; others dropped."""
    return L.lookup_join(_requested(spark, data_dir), read_table(spark, data_dir, "user_lookups"), "inner")


def lookup_profiles_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested user id, with its first usable profile or NULLs."""
    return L.lookup_join(_requested(spark, data_dir), read_table(spark, data_dir, "user_lookups"), "left")


def missing_key_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing broadcaster: resolved, empty, failed or not_requested."""
    return L.lookup_status(find_missing_broadcasters(spark, data_dir),
                           read_table(spark, data_dir, "user_lookups"))


def stale_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lookups for users the dimension already held: wasted requests."""
    return L.stale_lookups(read_table(spark, data_dir, "user_lookups"),
                           read_table(spark, data_dir, "user_profiles"))


def dimension_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids stored more than once, with their number of distinct versions."""
    return L.dimension_duplicates(read_table(spark, data_dir, "user_profiles"))


def refresh_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh rounds replayed over landed lookups.

    A key once added stays held, so each missing key is added on the first
    date it has a usable lookup, with that date's earliest usable fetch,
    which is its overall earliest usable fetch. No loop over dates is needed.
    """
    missing = find_missing_broadcasters(spark, data_dir)
    best = L.earliest_profiles(read_table(spark, data_dir, "user_lookups"))
    j = missing.join(best, missing["StreamerUserID"] == best["requested_id"])
    return j.select(F.col("StreamerUserID").alias("id"),
                    F.to_date("fetched_at").alias("round_date"), "fetched_at")


def _answers(appended_dir: str) -> str:
    return f"{appended_dir.rstrip('/')}_answered"


def answered_ids(spark: SparkSession, appended_dir: str) -> DataFrame:
    """Ids whose lookups led to the profiles appended so far, as ``requested_id``."""
    schema = StructType().add("requested_id", "string").add("refresh", "string")
    finished = files.named(spark, appended_dir, r"/([^/]+)/part-[^/]+$", "refresh")
    return read_or_empty(spark, _answers(appended_dir), schema).join(finished, "refresh", "left_semi").select("requested_id")


class Refresh:
    """Result of one dimension refresh: the counts and the appended rows."""

    def __init__(self, counts: DataFrame, appended: DataFrame, path: str):
        self.counts = counts
        self.appended = appended
        self.path = path


def refresh_dimension(spark: SparkSession, snapshots: DataFrame, base_users: DataFrame,
                      lookups: DataFrame, appended_dir: str) -> Refresh:
    """Insert profiles for snapshot broadcasters missing from the dimension.

    The dimension is ``base_users`` plus everything earlier refreshes
    appended under ``appended_dir`` (absent on the first run). Missing keys
    are looked up among landed responses; resolved ones are appended as a
    new TSV part folder with a header, unresolved ones are not recorded and
    are retried next time, existing profiles are never touched. A second
    run adds nothing, even where a profile came back under another id: the ids asked for
    are kept beside the profiles (see ``answered_ids``).
    """
    prior = read_tsv(spark, appended_dir, USER_SCHEMA, header=True, missing_ok=True)
    dimension = base_users.select(*USER_COLUMNS).unionByName(prior)
    fact = R.fact_keys(snapshots)
    dim = R.dimension_keys(dimension, as_columns=["StreamerUserID"]).unionByName(
        answered_ids(spark, appended_dir).select(F.col("requested_id").alias("StreamerUserID")))
    tagged = R.tagged_keys(fact, dim).persist()
    report = tagged.agg(
        F.count_if(F.col("side").bitwiseAND(F.lit(R.DIMENSION)) != 0).alias("dimension_keys"),
        F.count_if(F.col("side").bitwiseAND(F.lit(R.FACT)) != 0).alias("fact_keys"),
        F.count_if(F.col("side") == F.lit(R.FACT)).alias("missing_keys"))
    # One small row, taken before the append changes what the inputs read.
    row = report.first()
    logging.getLogger(__name__).info(
        "user dimension refresh: %d dimension keys, %d fact keys, %d missing",
        row.dimension_keys, row.fact_keys, row.missing_keys)
    counts = spark.createDataFrame([row], report.schema)
    missing = tagged.where(F.col("side") == R.FACT).select("StreamerUserID")
    found = settled(L.lookup_join(missing, lookups, "inner", key="StreamerUserID"), "found-profiles")
    name = work_dir(spark, "refresh").rsplit("/", 1)[1]
    batch = f"{appended_dir.rstrip('/')}/{name}"
    # first the ids, which only count once the profiles are there too
    found.select(F.col("StreamerUserID").alias("requested_id")).write.parquet(f"{_answers(appended_dir)}/refresh={name}")
    write_tsv(found.select(*USER_COLUMNS), batch, header=True)
    tagged.unpersist()
    return Refresh(counts, read_tsv(spark, batch, USER_SCHEMA, header=True), batch)


def refresh_user_dimension(spark: SparkSession, data_dir: str, appended_dir: str | None = None) -> DataFrame:
    """Run one refresh of the user dimension and return the appended profiles."""
    appended_dir = appended_dir or work_dir(spark, "user-dimension")
    result = refresh_dimension(
        spark, read_table(spark, data_dir, "stream_snapshots"),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "user_lookups"), appended_dir)
    return result.appended
