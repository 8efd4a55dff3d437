"""The tab-separated dialect of the run files and the user table.

Files are written with a tab separator, quotes only around fields that hold
a tab, a quote or a line break, inner quotes doubled, empty values empty
and never trimmed. Python's ``csv`` module with ``delimiter='\\t'`` reads
the files back exactly. Records are written with LF ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import read_or_empty

# Options for reading quoted TSV.
TSV_READ = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}

# Options for writing quoted TSV.
TSV_WRITE = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "extension": "tsv",
}


def write_tsv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> None:
    """Write text columns in the dialect; NULL is written as an empty field."""
    writer = df.write.mode(mode).options(**TSV_WRITE).option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
             missing_ok: bool = False, partitioned: bool = False, line_sep: str | None = None) -> DataFrame:
    """Read dialect files as text columns, empty fields as ''.

    ``header`` says whether each file starts with a header line; a
    headerless file read with ``header=False`` keeps its first row. With
    ``missing_ok`` a path that does not exist reads as empty and nothing is
    created. With ``partitioned`` the folder holds ``name=value`` partition
    folders whose columns must be in ``schema``.

    Records end as the header line does, with LF or CRLF, which each file decides for itself.
    Headerless files end records with LF unless ``line_sep`` says otherwise, as their first
    line break may stand inside a title.
    """
    opts = dict(TSV_READ, header=str(header).lower(), pathGlobFilter="*.tsv")
    if line_sep or not header:
        opts["lineSep"] = line_sep or "\n"
    if not partitioned:
        opts["recursiveFileLookup"] = "true"
    if missing_ok:
        df = read_or_empty(spark, path, schema, fmt="csv", **opts)
    else:
        df = spark.read.schema(schema).options(**opts).csv(path)
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()])
