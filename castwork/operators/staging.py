"""Landing run files into the staging table, and jobs over staging rows.

Run files are quoted TSV with a header line. They are tokenised inside the
JVM (see ``castwork.functions.tsv``); a record with other than 14 fields is
rejected with its path and position instead of being stored shifted.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tsv as T
from ..functions.text import blank, capture_date
from ..schemas import SNAPSHOT_COLUMNS
from ..sources.landing import is_run_file
from ..sources.tables import settled

N_FIELDS = len(SNAPSHOT_COLUMNS)


def landing_records(files: DataFrame) -> DataFrame:
    """Every record after the header of every run file:
    ``path, record_no`` (1-based after the header), ``fields`` (array)."""
    runs = files.where(is_run_file(F.col("path")))
    recs = runs.select("path", F.posexplode(T.split_records(F.col("content"))).alias("pos", "raw"))
    return recs.where(F.col("pos") > 0).select(
        "path", F.col("pos").cast("bigint").alias("record_no"),
        T.split_fields(F.col("raw")).alias("fields"))


def staged_rows(records: DataFrame) -> DataFrame:
    """Records with exactly 14 fields as ``path`` plus the snapshot columns."""
    good = records.where(F.size("fields") == N_FIELDS)
    return good.select("path", *[F.col("fields")[i].alias(c) for i, c in enumerate(SNAPSHOT_COLUMNS)])


def record_rejects(records: DataFrame) -> DataFrame:
    """Records whose field count is not 14."""
    return records.where(F.size("fields") != N_FIELDS).select(
        "path", "record_no", F.size("fields").cast("int").alias("fields"))


def load_report(files: DataFrame) -> DataFrame:
    """Per run file, zero-byte ones included: records loaded and rejected.
    Counted inside each file's row: no explode, no shuffle."""
    runs = files.where(is_run_file(F.col("path")))
    records = T.split_records(F.col("content"))
    counts = F.transform(F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0))),
                         lambda r: F.size(T.split_fields(r)))
    good = F.size(F.filter(F.col("_n"), lambda n: n == N_FIELDS))
    return runs.select("path", counts.alias("_n")).select(
        "path", good.cast("bigint").alias("loaded"),
        (F.size("_n") - good).cast("bigint").alias("rejected"))


def raw_delimited(files: DataFrame) -> DataFrame:
    """Run files read as an unquoted tab-delimited text table would: the
    header is a row, quotes stay, a tab shifts columns, ``\\N`` is NULL,
    short lines pad with NULL and extra fields are dropped."""
    runs = files.where(is_run_file(F.col("path")))
    lines = runs.select("path", F.explode(T.split_lines(F.col("content"))).alias("line"))
    parts = lines.select("path", F.split(F.col("line"), "\t", -1).alias("f"))
    return parts.select("path", *[
        F.nullif(F.get(F.col("f"), i), F.lit("\\N")).alias(c) for i, c in enumerate(SNAPSHOT_COLUMNS)])


def pending_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Run files none of whose records is in staging yet, matched on
    Timestamp and StreamID, with their record counts."""
    recs = landing_records(files).select(
        "path", F.get(F.col("fields"), 0).alias("Timestamp"), F.get(F.col("fields"), 1).alias("StreamID")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    keys = recs.select("Timestamp", "StreamID").distinct()
    # The staging table streams past the landing keys: when those are small
    # enough, adaptive execution broadcasts them after measuring their size.
    staged = snapshots.select("Timestamp", "StreamID").join(keys, ["Timestamp", "StreamID"], "left_semi")
    loaded = recs.join(staged.distinct(), ["Timestamp", "StreamID"], "left_semi").select("path").distinct()
    counts = recs.groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(loaded, "path", "left_anti")


def without_header_rows(snapshots: DataFrame) -> DataFrame:
    """Staging rows other than stored header lines."""
    header = (F.col("Timestamp") == F.lit("Timestamp")) & (F.col("StreamID") == F.lit("StreamID"))
    return snapshots.where(~F.coalesce(header, F.lit(False)))


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Header rows dropped, NULL as '', plus ``capture_date`` from a valid Timestamp."""
    rows = without_header_rows(snapshots)
    return rows.select(*[blank(F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS],
                       capture_date(F.col("Timestamp")).alias("capture_date"))


def daily_counts(snapshots: DataFrame) -> DataFrame:
    """Rows, distinct broadcasters and distinct broadcasts per capture date."""
    dated = snapshots.select(
        capture_date(F.col("Timestamp")).alias("capture_date"),
        blank(F.col("StreamerUserID")).alias("u"), blank(F.col("StreamID")).alias("s"))
    return dated.where(F.col("capture_date").isNotNull()).groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("u").alias("broadcasters"),
        F.count_distinct("s").alias("streams"))


def preview(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the order of all 14 columns (NULL first);
    a per-task top-n merged once, never a full sort."""
    return snapshots.orderBy(*[F.col(c).asc_nulls_first() for c in SNAPSHOT_COLUMNS]).limit(n)


def ensure_staging(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the staging database and its tables if absent; returns the
    qualified name of the row table. Tables are Parquet at fixed locations,
    so dropping them keeps the data. Alongside the rows live the rejects
    and the manifest of loaded files. Each row names its load, which counts once
    the manifest names it too."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    cols = ", ".join(f"`{c}` STRING" for c in ["path", *SNAPSHOT_COLUMNS, "load_id"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) "
              f"USING parquet LOCATION '{location}/{table}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}_rejects "
              f"(path STRING, record_no BIGINT, fields INT, load_id STRING) USING parquet "
              f"LOCATION '{location}/{table}_rejects'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}_files "
              f"(path STRING, loaded BIGINT, rejected BIGINT, loaded_at TIMESTAMP_NTZ, load_id STRING) "
              f"USING parquet LOCATION '{location}/{table}_files'")
    return f"{database}.{table}"


def finished_loads(spark: SparkSession, name: str, part: str = "") -> DataFrame:
    """Rows (or, with ``part="_rejects"``, rejects) of the loads that ran to their end."""
    done = spark.table(f"{name}_files").select("load_id").distinct()
    return spark.table(f"{name}{part}").join(done, "load_id", "left_semi").drop("load_id")


def load_pending(spark: SparkSession, files: DataFrame, database: str, table: str,
                 location: str) -> DataFrame:
    """Load every run file not yet loaded into the staging table.

    Header lines are never stored; malformed records go to ``<table>_rejects``
    with their path; each loaded file is recorded in ``<table>_files`` so a
    second load adds nothing. The manifest is written last: what a stopped load
    left behind is never read, and the next load takes its files anew. When nothing
    is pending the load is skipped. Returns the staged rows.
    """
    name = ensure_staging(spark, database, table, location)
    done = spark.table(f"{name}_files").select("path")
    pending = settled(files.where(is_run_file(F.col("path"))).select("path").join(done, "path", "left_anti"), "pending-files")
    if pending.isEmpty():
        return finished_loads(spark, name)
    load_id = uuid.uuid4().hex
    records = landing_records(files.join(pending, "path", "left_semi").select("path", "content")).persist()
    try:
        staged_rows(records).select("*", F.lit(load_id)).write.insertInto(name)
        record_rejects(records).select("*", F.lit(load_id)).write.insertInto(f"{name}_rejects")
    finally:
        records.unpersist()
    loaded, rejected = (spark.table(name + part).where(F.col("load_id") == load_id).groupBy("path").agg(F.count("*").alias(count))
                        for part, count in (("", "loaded"), ("_rejects", "rejected")))
    report = pending.join(loaded, "path", "left").join(rejected, "path", "left").select(
        "path", F.coalesce("loaded", F.lit(0)), F.coalesce("rejected", F.lit(0)), F.localtimestamp(), F.lit(load_id))
    report.write.insertInto(f"{name}_files")
    return finished_loads(spark, name)
