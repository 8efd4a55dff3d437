"""Reports on small tables written by hand."""

import pytest
from pyspark.sql import functions as F

from castwork.plans import analytics, reconcile
from castwork.schemas import SNAPSHOT_SCHEMA, USER_SCHEMA
from castwork.streaming import jobs


def snapshot(time, stream, user, game, viewers):
    return (time, stream, user, "", "", "", "t", game, "g", "live", "en", "True", "u", viewers)


@pytest.fixture
def folder(spark, tmp):
    day = "2026-03-02 "
    rows = [
        snapshot(day + "10:00:00", "s1", "u1", "g1", "10"), snapshot(day + "10:00:04", "s2", "u2", "g1", "30"),  # two pages of one run
        snapshot(day + "10:00:04", "s2", "u2", "g1", "30"),  # stored twice
        snapshot(day + "10:30:00", "s1", "u1", "g1", "20"),
        (day + "10:30:02", "s3", "u1", "", "", "", '"a', 'tab split"', "g1", "g", "live", "en", "True", "u"),  # shifted by a tab in its title
        snapshot(day + "23:59:58", "s1", "u1", "g1", "6"), snapshot("2026-03-03 00:00:03", "s2", "u2", "g1", "8"),  # one run over midnight
        tuple(SNAPSHOT_SCHEMA.fieldNames()),
    ]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{tmp}/stream_snapshots.parquet")
    users = [("u1", "l", "D", "", "partner", "", "", "", v, "c") for v in ("1", "2")]
    spark.createDataFrame(users, USER_SCHEMA).write.parquet(f"{tmp}/user_profiles.parquet")
    return tmp


def test_viewer_reports_count_each_capture_once(spark, folder):
    daily = {(str(r.capture_date), r.GameID): r for r in analytics.game_daily_viewers(spark, folder).collect()}
    first = daily["2026-03-02", "g1"]
    assert set(daily) == {("2026-03-02", "g1"), ("2026-03-03", "g1")}
    assert (first.captures, first.viewer_sum, first.avg_concurrent_viewers) == (4, 66, 22.0)
    hours = {str(r.capture_date): r.viewer_hours for r in analytics.game_viewer_hours(spark, folder).collect()}
    assert hours == {"2026-03-02": 10 * 0.5 + 20 * 1 + 30 * 1, "2026-03-03": 0}
    assert {r.StreamID: r.captures for r in analytics.broadcast_sessions(spark, folder).collect()} == {"s1": 3, "s2": 2}


def test_runs_are_told_apart_by_pauses(spark, folder):
    runs = {r.run_id: (r["rows"], r.broadcasts) for r in analytics.staging_runs(spark, folder).collect()}
    assert runs == {"20260302100000": (3, 2), "20260302103000": (2, 2), "20260302235958": (2, 2)}


def test_broadcaster_report_takes_one_profile(spark, folder):
    got = {r.StreamerUserID: r for r in analytics.broadcaster_report(spark, folder).collect()}
    assert set(got) == {"u1", "u2"}
    assert (got["u1"].broadcasts, got["u1"].captures, got["u1"].peak_viewers, got["u1"].mean_viewers, got["u1"].login) == (1, 3, 20, 12.0, "l")
    assert not got["u2"].has_profile and got["u2"].login is None and got["u2"].captures == 2


def test_file_coverage_counts_keys_and_short_records(spark, tmp):
    text = 'h\r\nx\ty\tu1\r\nx\t"a\r\nb"\tu1\r\nx\ty\tu9\r\nshort\r\n'
    files = spark.createDataFrame([("a.tsv", text), ("b.tsv", ""), ("c.txt", text)], "path string, content string")
    users = spark.createDataFrame([("u1",), ("u1",)], "id string")
    got = {r.path: tuple(r)[1:] for r in reconcile.file_coverage(files, users, f"{tmp}/short").collect()}
    assert got == {"a.tsv": (2, 1, 1), "b.tsv": (0, 0, 0)}
    assert [(r.path, r.record_no) for r in spark.read.parquet(f"{tmp}/short").collect()] == [("a.tsv", 4)]


def test_requests_that_reach_the_stream_late_are_served(spark, tmp):
    schema = "request_id long, client_id string, user_id string, requested_at timestamp_ntz, logged_at timestamp_ntz, cost int"

    def land(ids):
        rows = spark.range(1).select(F.explode(F.array(*(F.lit(i).cast("long") for i in ids))).alias("request_id"))
        at = F.expr("timestamp_ntz'2026-03-02 10:00:00' + make_dt_interval(0, 0, 0, request_id)")
        rows.select("request_id", F.lit("c").alias("client_id"), F.lit("u").alias("user_id"), at.alias("requested_at"), at.alias("logged_at"),
                    F.lit(1).alias("cost")).coalesce(1).write.mode("append").parquet(f"{tmp}/log")

    for ids in ([1, 3], [2, 4, 3]):
        land(ids)
        stream = lambda: spark.readStream.schema(schema).parquet(f"{tmp}/log")
        jobs.release_times(spark, stream(), f"{tmp}/r", f"{tmp}/rc")
        jobs.admissions(spark, stream(), f"{tmp}/a", f"{tmp}/ac")
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp}/r/released").collect()) == [1, 2, 3, 4]
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp}/a/admitted").collect()) == [1, 2, 3, 4]
