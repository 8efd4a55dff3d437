"""The landing directory: run files waiting to be loaded into staging.

A landing listing is a DataFrame of ``(path, modified_at, content)``, one row
per file: what Spark's ``binaryFile`` source returns for a folder, with the
content decoded as UTF-8. Every job on landing files takes such a listing,
so the same code serves a real folder and a table of landed files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_FILE_GLOB = "*.tsv"


def is_run_file(path: Column) -> Column:
    """Run files end in ``.tsv`` exactly; ``.crc``, ``._COPYING_`` and notes do not count."""
    return path.endswith(".tsv")


def relative_path(path: Column, root: str) -> Column:
    """A file path relative to ``root`` (with or without a ``file:`` scheme)."""
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    prefix = root.rstrip("/") + "/"
    prefix = prefix[len("file:"):] if prefix.startswith("file:") else prefix
    prefix = prefix.lstrip("/")
    return F.regexp_replace(F.regexp_replace(bare, "^/+", ""), "^" + re.escape(prefix), "")


def read_landing(spark: SparkSession, landing_dir: str, root: str | None = None,
                 run_files_only: bool = True) -> DataFrame:
    """List a landing folder as ``(path, modified_at, content, length)``. Files are only
    read where ``content`` is used.

    ``root`` names the folder that paths are reported relative to (default:
    the parent of ``landing_dir``). Only ``*.tsv`` files are read unless
    ``run_files_only`` is false.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if run_files_only:
        reader = reader.option("pathGlobFilter", RUN_FILE_GLOB)
    files = reader.load(landing_dir)
    root = root or landing_dir.rstrip("/").rsplit("/", 1)[0]
    return files.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
        "length",
    )


def inventory(files: DataFrame) -> DataFrame:
    """Run files with their byte length, from the listing where it has one."""
    length = F.col("length") if "length" in files.columns else F.octet_length(F.coalesce(F.col("content"), F.lit("")))
    return files.where(is_run_file(F.col("path"))).select("path", length.cast("bigint").alias("length"), "modified_at")
