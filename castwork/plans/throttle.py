"""Rate limits on the lookup request log: 10 requests a second per client,
bursts of 30, each request costing its ``cost`` in tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import micros
from ..operators import throttle as T
from ..sources.tables import read_table

RATE_PER_SECOND = 10
BURST = 30


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log; repeated log lines (equal request_id) are dropped by
    the rate-limit operators inside their own partitioning."""
    return read_table(spark, data_dir, "api_requests")


def throttle_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its release time and delay; none is dropped."""
    out = T.release_times(requests(spark, data_dir), "client_id", "requested_at", "request_id",
                          cost="cost", interval_us=T.interval_from_rate(RATE_PER_SECOND), burst=BURST,
                          distinct_by="request_id")
    return out.select("request_id", "client_id", "requested_at", "released_at",
                      (F.col("released_us") - micros(F.col("requested_at"))).alias("delay_us"))


def throttle_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, how many were delayed, the largest delay, the last release."""
    out = throttle_release_times(spark, data_dir)
    return out.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay_us") > 0).alias("delayed"),
        F.max("delay_us").alias("max_delay_us"),
        F.max("released_at").alias("last_release"))


def token_bucket_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request flagged admitted or refused by its client's bucket."""
    out = T.admissions(requests(spark, data_dir), "client_id", "requested_at", "request_id",
                       cost="cost", interval_us=T.interval_from_rate(RATE_PER_SECOND), burst=BURST,
                       distinct_by="request_id")
    return out.select("request_id", "client_id", "requested_at", "admitted")


def token_bucket_admission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests admitted and refused."""
    out = token_bucket_admission(spark, data_dir)
    return out.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("admitted").alias("admitted"),
        F.count_if(~F.col("admitted")).alias("refused"))
