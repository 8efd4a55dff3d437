"""Analytics over the staged snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import micros, parse_capture_time, run_id
from ..operators.runs import run_starts
from ..schemas import SNAPSHOT_COLUMNS
from ..session import work_dir
from ..sources.tables import read_table


def _timed(snapshots: DataFrame) -> DataFrame:
    """Staging rows with a valid capture time, ids as text (NULL as ''), viewers
    as an integer where the text is one. Stored header lines have no valid time."""
    viewers = F.when(F.col("ViewerCount").rlike(r"^[0-9]{1,18}\z"), F.col("ViewerCount").cast("bigint"))
    return snapshots.withColumn("captured_at", parse_capture_time(F.col("Timestamp"))).where(F.col("captured_at").isNotNull()).select(
        "captured_at", F.to_date("captured_at").alias("capture_date"),
        F.coalesce("StreamID", F.lit("")).alias("StreamID"),
        F.coalesce("StreamerUserID", F.lit("")).alias("StreamerUserID"),
        F.coalesce("GameID", F.lit("")).alias("GameID"), "Maturity", viewers.alias("viewers"))


def _captures(snapshots: DataFrame) -> DataFrame:
    """Distinct captures whose columns are in place: a load that shifted or broke a
    row leaves other text, or nothing, in its yes-or-no column."""
    return _timed(snapshots).where(F.col("Maturity").isin("True", "False", "")).drop("Maturity").distinct()


def broadcast_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broadcast: its broadcaster (at the latest capture), first
    and last capture, captures, distinct games, and peak and mean viewers
    over captures whose viewer count is an integer."""
    c = _captures(read_table(spark, data_dir, "stream_snapshots"))
    return c.groupBy("StreamID").agg(
        F.max_by("StreamerUserID", F.struct("captured_at", "StreamerUserID")).alias("StreamerUserID"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("GameID").alias("games"),
        F.max("viewers").alias("peak_viewers"),
        F.avg("viewers").alias("mean_viewers"))


def game_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture date and game: captures, distinct broadcasters, the sum
    and peak of viewer counts, and average concurrent viewers per run of that
    date (viewer sum divided by the date's runs; each page of a run has a capture
    time of its own)."""
    c = _captures(read_table(spark, data_dir, "stream_snapshots"))
    runs = run_starts(c).groupBy(F.to_date("captured_at").alias("capture_date")).agg(F.count_distinct("run_start").alias("runs"))
    games = c.groupBy("capture_date", "GameID").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("StreamerUserID").alias("broadcasters"),
        F.sum("viewers").alias("viewer_sum"),
        F.max("viewers").alias("peak_viewers"))
    return games.join(runs, "capture_date").select(
        "capture_date", "GameID", "captures", "broadcasters", "viewer_sum", "peak_viewers",
        (F.col("viewer_sum") / F.col("runs")).alias("avg_concurrent_viewers"))


def next_capture_times(captures: DataFrame) -> DataFrame:
    """Each distinct (StreamID, captured_at) with the broadcast's next later
    capture time (NULL for its last one).

    Found in two levels so a broadcast seen in a huge number of runs does not
    sit in one task: ``lead`` within (broadcast, capture date), then the
    first capture of the broadcast's next date for each date's last capture.
    """
    times = captures.select("StreamID", "captured_at", "capture_date") \
        .repartition("StreamID", "capture_date").dropDuplicates(["StreamID", "capture_date", "captured_at"])
    within = Window.partitionBy("StreamID", "capture_date").orderBy("captured_at")
    local = times.withColumn("_next", F.lead("captured_at").over(within))
    days = times.groupBy("StreamID", "capture_date").agg(F.min("captured_at").alias("_first"))
    days = days.select("StreamID", "capture_date", F.lead("_first").over(
        Window.partitionBy("StreamID").orderBy("capture_date")).alias("_next_day"))
    return local.join(days, ["StreamID", "capture_date"]).select(
        "StreamID", "captured_at", F.coalesce("_next", "_next_day").alias("next_at"))


def game_viewer_hours(spark: SparkSession, data_dir: str, max_gap_minutes: int = 60) -> DataFrame:
    """Viewer-hours per capture date and game: each capture's viewer count
    times the time until the broadcast's next capture, at most
    ``max_gap_minutes`` (a broadcast's last capture adds nothing). Sums are
    exact (decimal viewer-microseconds) before the one conversion to hours."""
    c = _captures(read_table(spark, data_dir, "stream_snapshots"))
    nxt = next_capture_times(c)
    cap_us = max_gap_minutes * 60 * 1_000_000
    j = c.join(nxt, ["StreamID", "captured_at"])
    covered = F.least(F.coalesce(micros(F.col("next_at")) - micros(F.col("captured_at")), F.lit(0)),
                      F.lit(cap_us))
    weighted = F.col("viewers").cast("decimal(20,0)") * covered.cast("decimal(20,0)")
    agg = j.groupBy("capture_date", "GameID").agg(F.sum(weighted).alias("_vus"))
    return agg.select("capture_date", "GameID",
                      (F.coalesce(F.col("_vus"), F.lit(0)) / F.lit(3_600_000_000)).cast("double").alias("viewer_hours"))


def broadcaster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broadcaster seen live: reach, first and last sighting, and profile.

    Of a user's profile rows one is taken, so repeats multiply nothing."""
    c = _timed(read_table(spark, data_dir, "stream_snapshots")).where(F.col("viewers").isNotNull())
    c = c.select("StreamerUserID", "StreamID", "captured_at", "viewers").distinct()
    seen = c.groupBy("StreamerUserID").agg(
        F.count_distinct("StreamID").alias("broadcasts"), F.count(F.lit(1)).alias("captures"),
        F.max("viewers").alias("peak_viewers"), F.avg("viewers").alias("mean_viewers"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))
    profile = ["login", "display_name", "broadcaster_type", "created_at"]
    users = read_table(spark, data_dir, "user_profiles").groupBy("id").agg(F.min(F.struct(*profile)).alias("p"))
    return seen.join(users, seen.StreamerUserID == users.id, "left").select(*seen.columns, F.col("id").isNotNull().alias("has_profile"), *(f"p.{c}" for c in profile))


def split_runs(spark: SparkSession, snapshots: DataFrame, path: str, pause_seconds: int = 10) -> DataFrame:
    """Write staging rows under ``path``: those of a run below ``runs/run_id=...``, rows without a
    valid capture time below ``no_run``. Returns the rows of runs with their run id."""
    rows = snapshots.select(*SNAPSHOT_COLUMNS, parse_capture_time(F.col("Timestamp")).alias("captured_at"))
    timed = rows.where(F.col("captured_at").isNotNull())
    named = timed.join(run_starts(timed, pause_seconds), "captured_at").withColumn("run_id", run_id(F.col("run_start"))).drop("run_start")
    named.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(f"{path}/runs")
    rows.where(F.col("captured_at").isNull()).drop("captured_at").write.parquet(f"{path}/no_run")
    return spark.read.schema(named.schema).parquet(f"{path}/runs")


def staging_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polls that the staging table holds: their time span, rows and broadcasts."""
    rows = split_runs(spark, read_table(spark, data_dir, "stream_snapshots"), work_dir(spark, "staging-runs"))
    return rows.groupBy("run_id").agg(
        F.min("captured_at").alias("first_capture"), F.max("captured_at").alias("last_capture"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.coalesce("StreamID", F.lit(""))).alias("broadcasts"))
