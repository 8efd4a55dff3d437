"""Streaming jobs over landed pages, staging rows, landing files and the
request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as P
from ..operators import reconcile as R
from ..operators import staging as G
from ..operators.throttle import interval_from_rate
from . import throttle as T
from ..schemas import SNAPSHOT_COLUMNS, text_schema
from ..session import work_dir
from ..sources import files
from ..sources.landing import RUN_FILE_GLOB, relative_path
from ..sources.tables import TABLE_SCHEMAS, read_table, table_path

RATE_PER_SECOND = 10
BURST = 30
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One table of a folder of Parquet tables read as a stream of its files, be it one file or a folder of part files."""
    path = table_path(data_dir, name)
    if files.is_folder(spark, path):
        return folder_stream(spark, path, name, max_files)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet part files of one table read as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _batch_writer(outputs):
    """foreachBatch sink writing each derived frame into
    ``<path>/batch_id=<n>``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            for path, derive in outputs:
                derive(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_to_end(stream: DataFrame, checkpoint: str, sink, mode: str = "append") -> None:
    """Process everything available now, then stop."""
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Union of every batch folder of a sink, without the batch column."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


# Pages -> snapshot rows -----------------------------------------------------

def flatten_pages_query(pages: DataFrame, out_dir: str, checkpoint: str) -> tuple:
    """Start-to-end flattening of a page stream into ``<out>/rows`` and
    ``<out>/rejects``; a page landed twice is taken once (streaming dedupe)."""
    decoded = P.decode_pages(pages.dropDuplicates(P.PAGE_KEY))

    def rows(batch):
        return P.snapshot_rows(P.page_records(batch))

    def rejects(batch):
        records = P.page_records(batch)
        invalid = batch.where(~F.col("valid")).select(
            *P.PAGE_KEY, F.lit("invalid_json").alias("reason"), F.lit(None).cast("int").alias("record_index"))
        bad = records.where(F.col("bad")).select(*P.PAGE_KEY, F.lit("bad_record").alias("reason"), "record_index")
        return invalid.unionByName(bad)

    sink = _batch_writer([(f"{out_dir}/rows", rows), (f"{out_dir}/rejects", rejects)])
    return decoded, sink


def flatten_pages(spark: SparkSession, pages: DataFrame, out_dir: str, checkpoint: str) -> None:
    decoded, sink = flatten_pages_query(pages, out_dir, checkpoint)
    run_to_end(decoded, checkpoint, sink)


def flatten_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages flattened as a stream, started, stopped and restarted."""
    out = work_dir(spark, "pages-stream")
    for _ in range(2):
        flatten_pages(spark, table_stream(spark, data_dir, "stream_pages"), out, f"{out}/_checkpoint")
    schema = P.flatten_pages(read_table(spark, data_dir, "stream_pages")).schema
    return read_batches(spark, f"{out}/rows", schema)


# Pages -> per-run summary --------------------------------------------------

def finish_summary(agg: DataFrame) -> DataFrame:
    return agg.select("run_id", "pages", "records", "first_fetch", "last_fetch", P.completeness())


def run_summary(spark: SparkSession, pages: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the per-run summary current; the summary is rewritten whole each
    batch (one small row per run)."""
    agg = P.summarise_runs(P.page_stats(P.decode_pages(pages.dropDuplicates(P.PAGE_KEY))))

    def write(batch: DataFrame, batch_id: int):
        finish_summary(batch).write.mode("overwrite").parquet(f"{out_dir}/summary")

    run_to_end(agg, checkpoint, write, mode="complete")


def run_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run summary kept by a stream over the pages, across a restart."""
    out = work_dir(spark, "summary-stream")
    for _ in range(2):
        run_summary(spark, table_stream(spark, data_dir, "stream_pages"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/summary")


# Staging rows -> missing broadcasters ----------------------------------------

def missing_broadcasters(spark: SparkSession, snapshots: DataFrame, users: DataFrame,
                         out_dir: str, checkpoint: str) -> None:
    """Distinct fact keys without a profile, kept as staging rows stream in.
    Streaming dedupe keeps each key once across batches and restarts."""
    keys = R.fact_keys(snapshots).dropDuplicates(["StreamerUserID"])
    dim = R.dimension_keys(users, as_columns=["StreamerUserID"]).distinct()
    missing = keys.join(dim, "StreamerUserID", "left_anti")
    run_to_end(missing, checkpoint, _batch_writer([(f"{out_dir}/missing", lambda b: b)]))


def missing_broadcasters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "missing-stream")
    users = read_table(spark, data_dir, "user_profiles")
    for _ in range(2):
        missing_broadcasters(spark, table_stream(spark, data_dir, "stream_snapshots"), users,
                             out, f"{out}/_checkpoint")
    schema = R.fact_keys(read_table(spark, data_dir, "stream_snapshots")).schema
    return read_batches(spark, f"{out}/missing", schema)


# Landing files -> staging ------------------------------------------------

def landing_stream(spark: SparkSession, landing_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run files arriving in a landing folder, as ``(path, modified_at, content)``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("pathGlobFilter", RUN_FILE_GLOB)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(landing_dir)
    return raw.select(relative_path(F.col("path"), root).alias("path"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.col("content").cast("string").alias("content"))


def ingest_landing(spark: SparkSession, files_stream: DataFrame, staging_dir: str) -> None:
    """Load run files into staging as they arrive: rows to ``rows``, bad
    records to ``rejects``. The checkpoint lives with the staging data, so
    each file is loaded once across stops and restarts."""
    def rows(batch):
        return G.staged_rows(G.landing_records(batch))

    def rejects(batch):
        return G.record_rejects(G.landing_records(batch))

    sink = _batch_writer([(f"{staging_dir}/rows", rows), (f"{staging_dir}/rejects", rejects)])
    run_to_end(files_stream, f"{staging_dir}/_checkpoint", sink)


def staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    return read_batches(spark, f"{staging_dir}/rows", text_schema(["path", *SNAPSHOT_COLUMNS]))


# Request log -> rate limits ---------------------------------------------------

def release_times(spark: SparkSession, requests: DataFrame, out_dir: str, checkpoint: str,
                  rate: float = RATE_PER_SECOND, burst: int = BURST) -> None:
    run_to_end(requests.dropDuplicates(["request_id"]), checkpoint, T.release_sink(out_dir, interval_from_rate(rate), burst))


def admissions(spark: SparkSession, requests: DataFrame, out_dir: str, checkpoint: str,
               rate: float = RATE_PER_SECOND, burst: int = BURST) -> None:
    run_to_end(requests.dropDuplicates(["request_id"]), checkpoint, T.admission_sink(out_dir, interval_from_rate(rate), burst))


def release_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release times assigned as the request log streams in, across a restart."""
    out = work_dir(spark, "release-stream")
    for _ in range(2):
        release_times(spark, table_stream(spark, data_dir, "api_requests"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/released").select(
        "request_id", "client_id", "requested_at", "released_at")


def token_bucket_admission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions decided as the request log streams in, across a restart."""
    out = work_dir(spark, "admission-stream")
    for _ in range(2):
        admissions(spark, table_stream(spark, data_dir, "api_requests"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/admitted").select(
        "request_id", "client_id", "requested_at", "admitted")
