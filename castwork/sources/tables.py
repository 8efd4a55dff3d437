"""Reading named tables from a folder of Parquet files with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas as S
from ..session import work_dir

# Schema of each project table; shared tables are read as stored.
TABLE_SCHEMAS = {
    "stream_snapshots": S.SNAPSHOT_SCHEMA,
    "user_profiles": S.USER_SCHEMA,
    "stream_pages": S.PAGES_SCHEMA,
    "user_lookups": S.LOOKUPS_SCHEMA,
    "landing_files": S.LANDING_SCHEMA,
    "api_requests": S.REQUESTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with its explicit schema when it has one."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def _is_missing_path(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet", **options) -> DataFrame:
    """Read a table that may not exist yet; a missing path reads as empty.

    Nothing is created by the read, so the first run of a job finds an
    empty dimension and later runs find what earlier runs appended.
    """
    try:
        df = spark.read.schema(schema).options(**options).format(fmt).load(path)
        df.schema  # resolve now so a missing path is seen here
        return df
    except AnalysisException as exc:
        if not _is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later reads see the same rows
    whatever changes meanwhile, and the planner knows how large they are."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
