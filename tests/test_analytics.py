from castwork.plans import analytics, sql

from .helpers import same_bag


def test_jobs_match_sql_statements(spark, sf01):
    assert same_bag(analytics.broadcast_sessions(spark, sf01), sf01, sql.load("broadcast_sessions")) > 0
    assert same_bag(analytics.game_daily_viewers(spark, sf01), sf01, sql.load("game_daily_viewers")) > 0


def test_sessions_ignore_header_rows_and_bad_counts(spark, tmp):
    cols = ["Timestamp", "StreamID", "StreamerUserID", "StreamerLoginName", "StreamerDisplayName",
            "StreamerStartTime", "StreamerTitle", "GameID", "GameName", "StreamType", "StreamLanguage",
            "Maturity", "ThumbnailURL", "ViewerCount"]
    rows = [tuple(cols),
            ("2026-03-02 10:00:00", "s1", "u1", "", "", "", "", "g1", "", "", "", "", "", "10"),
            ("2026-03-02 11:00:00", "s1", "u1", "", "", "", "", "g2", "", "", "", "", "", "12.3K"),
            ("2026-03-02 12:00:00", "s1", "u1", "", "", "", "", "g2", "", "", "", "", "", "30")]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    df.write.parquet(f"{tmp}/stream_snapshots.parquet")
    s = analytics.broadcast_sessions(spark, tmp).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.captures, r.games, r.peak_viewers, r.mean_viewers) == (3, 2, 30, 20.0)


def test_viewer_hours_weight_each_capture_until_the_next(spark, sf01, tmp):
    assert same_bag(analytics.game_viewer_hours(spark, sf01), sf01, sql.load("game_viewer_hours")) > 0
    cols = ["Timestamp", "StreamID", "StreamerUserID", "StreamerLoginName", "StreamerDisplayName",
            "StreamerStartTime", "StreamerTitle", "GameID", "GameName", "StreamType", "StreamLanguage",
            "Maturity", "ThumbnailURL", "ViewerCount"]

    def row(ts, sid, game, viewers):
        return (ts, sid, "u", "", "", "", "", game, "", "", "", "", "", viewers)
    rows = [row("2026-03-02 23:30:00", "s", "g", "100"),   # next capture 45 minutes later, next day
            row("2026-03-03 00:15:00", "s", "g", "200"),   # next capture 3 hours later: capped at 1 hour
            row("2026-03-03 03:15:00", "s", "g", "50")]    # last capture adds nothing
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)) \
        .write.parquet(f"{tmp}/stream_snapshots.parquet")
    got = {str(r.capture_date): r.viewer_hours for r in analytics.game_viewer_hours(spark, tmp).collect()}
    assert got == {"2026-03-02": 75.0, "2026-03-03": 200.0}
