"""Jobs over the landing directory and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import staging as G
from ..operators.repair import rebuild_records, repair_split_rows
from ..schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, USER_COLUMNS, USER_SCHEMA
from ..session import work_dir
from ..sources.landing import inventory
from ..sources.tables import read_table
from ..sources.tsv import read_tsv, write_tsv

STAGING_DATABASE = "broadcast_staging"
STAGING_TABLE = "stream_stg"


def _landing(spark, data_dir):
    return read_table(spark, data_dir, "landing_files")


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run files waiting in the landing directory, with byte sizes."""
    return inventory(_landing(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run file: records a staging load takes and rejects."""
    return G.load_report(_landing(spark, data_dir))


def quarantine_bad_tsv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of run files whose field count is not 14."""
    return G.record_rejects(G.landing_records(_landing(spark, data_dir)))


def scan_raw_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run files read as an unquoted tab-delimited text table reads them."""
    return G.raw_delimited(_landing(spark, data_dir))


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run files whose runs are not in staging yet."""
    return G.pending_files(_landing(spark, data_dir), read_table(spark, data_dir, "stream_snapshots"))


def load_staging(spark: SparkSession, files: DataFrame, location: str,
                 database: str = STAGING_DATABASE, table: str = STAGING_TABLE) -> DataFrame:
    """Load pending run files into ``database.table`` stored under ``location``."""
    return G.load_pending(spark, files, database, table, location)


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing run file into a fresh staging table, then load
    again to show the second load adds nothing; returns the staged rows."""
    location = work_dir(spark, "staging")
    database = f"{STAGING_DATABASE}_{location.rsplit('-', 1)[1]}"
    files = _landing(spark, data_dir)
    load_staging(spark, files, location, database)
    staged = load_staging(spark, files, location, database)
    return staged.select("path", *SNAPSHOT_COLUMNS)


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 staging rows in the order of the 14 columns."""
    return G.preview(read_table(spark, data_dir, "stream_snapshots"))


def daily_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, broadcasters and broadcasts per capture date."""
    return G.daily_counts(read_table(spark, data_dir, "stream_snapshots"))


def write_staging_parquet(spark: SparkSession, snapshots: DataFrame, path: str) -> DataFrame:
    """Rewrite staging rows as Parquet partitioned by capture date. A rerun
    replaces the whole table. Rows are rebalanced by date, so a large date is
    split over several tasks and files."""
    clean = G.clean_snapshots(snapshots)
    (clean.hint("rebalance", "capture_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("capture_date").parquet(path))
    return spark.read.schema(clean.schema).parquet(path)


def staging_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows as a columnar table by capture date, written twice."""
    path = work_dir(spark, "staging-parquet")
    snaps = read_table(spark, data_dir, "stream_snapshots")
    write_staging_parquet(spark, snaps, path)
    return write_staging_parquet(spark, snaps, path)


def tsv_roundtrip_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows written as headerless history text and read back."""
    path = work_dir(spark, "history-text")
    snaps = read_table(spark, data_dir, "stream_snapshots").select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SNAPSHOT_COLUMNS])
    write_tsv(snaps, path, header=False, mode="append")
    return read_tsv(spark, path, SNAPSHOT_SCHEMA, header=False)


def export_user_dimension_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension written as TSV with a header and read back."""
    path = work_dir(spark, "user-text")
    write_tsv(read_table(spark, data_dir, "user_profiles").select(*USER_COLUMNS), path, header=True)
    return read_tsv(spark, path, USER_SCHEMA, header=True)


def split_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows rebuilt into their original records where a tab-split
    load shifted or broke them; see ``castwork.operators.repair``."""
    rows = read_table(spark, data_dir, "stream_snapshots")
    return repair_split_rows(rows.select("*", "_metadata.file_path", "_metadata.row_index"), "file_path", "row_index")


def staged_lines_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original records of staging rows that kept their file and line number."""
    return rebuild_records(read_table(spark, data_dir, "staged_lines"))
