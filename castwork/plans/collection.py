"""One whole collection round: landed pages to run files, staging and new profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import reconcile as R
from ..operators.enrich import RESPONSE_SCHEMA, enrich_partitions
from ..operators.lookups import lookup_rejects
from ..operators.staging import load_pending
from ..schemas import USER_COLUMNS, USER_SCHEMA
from ..session import work_dir
from ..sources.landing import read_landing
from ..sources.tsv import read_tsv
from .lookups import Refresh, answered_ids, refresh_dimension
from .pages import capture_runs


def collect(spark: SparkSession, pages: DataFrame, users: DataFrame, fetch: Callable[[list], list],
            folder: str, database: str, **pace) -> Refresh:
    """Capture new runs, load their files into staging, then look up every broadcaster
    without a profile and append what was found.

    ``fetch`` answers a list of user ids with one response body each; ``pace`` goes
    to ``enrich_partitions``. All output lies under ``folder``. Each step skips what it
    did before, so a stopped round can be run again and a second round adds nothing;
    only ids without a usable answer are asked for anew. Bad pages and records are kept under
    ``history_rejects``, answers that can't be read under ``response_rejects``.
    """
    folder = folder.rstrip("/")
    capture_runs(spark, pages, f"{folder}/history", f"{folder}/landing")
    staged = load_pending(spark, read_landing(spark, f"{folder}/landing"), database, "snapshots", f"{folder}/staging")
    appended = f"{folder}/profiles"
    known = users.select(*USER_COLUMNS).unionByName(read_tsv(spark, appended, USER_SCHEMA, header=True, missing_ok=True))
    held = R.dimension_keys(known, as_columns=["StreamerUserID"]).unionByName(
        answered_ids(spark, appended).withColumnRenamed("requested_id", "StreamerUserID"))
    this_round = work_dir(spark, "round").rsplit("/", 1)[1]
    responses = f"{folder}/responses/{this_round}"
    enrich_partitions(spark, R.missing_keys(R.fact_keys(staged), held), fetch, responses, **pace)
    landed = spark.read.schema(RESPONSE_SCHEMA).parquet(responses)
    lookup_rejects(landed).write.parquet(f"{folder}/response_rejects/{this_round}")
    return refresh_dimension(spark, staged, users, landed, appended)
