"""Which broadcasters in the snapshots have no profile yet, and how many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import form_encode
from ..operators import reconcile as R
from ..operators.staging import landing_records
from ..schemas import USER_SCHEMA
from ..session import work_dir
from ..sources.landing import is_run_file
from ..sources.tables import read_or_empty, read_table, table_path

DEFAULT_LOOKUP_BASE = "https://api.example.invalid/users?id="


def _keys(spark, data_dir, users_path=None):
    snaps = read_table(spark, data_dir, "stream_snapshots")
    users = read_or_empty(spark, users_path or table_path(data_dir, "user_profiles"), USER_SCHEMA)
    return R.fact_keys(snaps), R.dimension_keys(users, as_columns=["StreamerUserID"])


def find_missing_broadcasters(spark: SparkSession, data_dir: str, users_path: str | None = None) -> DataFrame:
    """Distinct snapshot broadcaster ids with no profile in the user table;
    a user table that does not exist counts as empty."""
    fact, dim = _keys(spark, data_dir, users_path)
    return R.missing_keys(fact, dim)


def bootstrap_missing_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-run reconciliation: the user table does not exist yet, so every
    distinct snapshot broadcaster is missing. Reading creates nothing."""
    absent = work_dir(spark, "no-user-table")
    return find_missing_broadcasters(spark, data_dir, users_path=absent)


def keys_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct broadcaster ids present in snapshots and in the user table."""
    fact, dim = _keys(spark, data_dir)
    return R.keys_intersect(fact, dim)


def key_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dimension keys, distinct fact keys, and fact keys missing."""
    fact, dim = _keys(spark, data_dir)
    return R.key_coverage(fact, dim)


def approx_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of distinct dimension and fact keys."""
    fact, dim = _keys(spark, data_dir)
    return R.approx_key_coverage(fact, dim)


def composite_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot (user id, login) pairs absent from the dimension's pairs."""
    snaps = read_table(spark, data_dir, "stream_snapshots")
    users = read_table(spark, data_dir, "user_profiles")
    fact = R.fact_keys(snaps, ["StreamerUserID", "StreamerLoginName"])
    dim = R.dimension_keys(users, ["id", "login"], ["StreamerUserID", "StreamerLoginName"])
    return R.missing_keys(fact, dim)


def lookup_request_urls(spark: SparkSession, data_dir: str, base: str = DEFAULT_LOOKUP_BASE) -> DataFrame:
    """The lookup request address of every missing broadcaster."""
    missing = find_missing_broadcasters(spark, data_dir)
    return missing.select("StreamerUserID",
                          F.concat(F.lit(base), form_encode(F.col("StreamerUserID"))).alias("url"))


def file_coverage(files: DataFrame, users: DataFrame, rejects_path: str, file_keys=(2,), user_keys=(0,)) -> DataFrame:
    """Per run file: distinct keys, those without a profile, and records too short for a key.

    Keys are chosen by 0-based position on each side. Short records are written to
    ``rejects_path`` with their file and place in it."""
    runs = files.where(is_run_file(F.col("path")))
    names = [f"k{i}" for i in range(len(file_keys))]
    records = landing_records(runs).withColumn("short", F.size("fields") <= max(file_keys))
    records.where("short").select("path", "record_no", "fields").write.parquet(rejects_path)
    keys = records.where("NOT short").select("path", *(F.get("fields", F.lit(p)).alias(n) for p, n in zip(file_keys, names))).distinct()
    known = R.select_by_position(users, user_keys).toDF(*names).distinct().withColumn("known", F.lit(True))
    found = keys.join(known, names, "left").groupBy("path").agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("known").isNull()).alias("missing_keys"))
    short = records.groupBy("path").agg(F.count_if("short").alias("short_records"))
    return runs.select("path").join(found, "path", "left").join(short, "path", "left").na.fill(0, ["keys", "missing_keys", "short_records"])


def run_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many broadcasters each waiting run file holds and how many lack a profile."""
    return file_coverage(read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "user_profiles"), work_dir(spark, "short-records"))
