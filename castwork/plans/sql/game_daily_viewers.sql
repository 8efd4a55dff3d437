-- Per capture date and game: captures, broadcasters, viewer sum and peak, viewers per run.
WITH c AS (
  SELECT DISTINCT try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') AS captured_at,
    coalesce(StreamID, '') AS StreamID, coalesce(StreamerUserID, '') AS StreamerUserID, coalesce(GameID, '') AS GameID,
    CASE WHEN regexp_full_match(ViewerCount, '[0-9]{1,18}') THEN CAST(ViewerCount AS BIGINT) END AS viewers
  FROM stream_snapshots
  WHERE regexp_full_match(Timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND Maturity IN ('True', 'False', '')),
v AS (SELECT *, CAST(captured_at AS DATE) AS capture_date FROM c WHERE captured_at IS NOT NULL),
t AS (SELECT DISTINCT captured_at, capture_date FROM v),
g AS (SELECT *, captured_at - lag(captured_at) OVER (ORDER BY captured_at) AS gap FROM t),
s AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 10 SECOND) OVER (ORDER BY captured_at) AS run FROM g),
r AS (SELECT capture_date, count(DISTINCT run) AS runs FROM s GROUP BY 1)
SELECT v.capture_date, GameID, count(*) AS captures, count(DISTINCT StreamerUserID) AS broadcasters,
  sum(viewers) AS viewer_sum, max(viewers) AS peak_viewers, sum(viewers) / any_value(r.runs) AS avg_concurrent_viewers
FROM v JOIN r USING (capture_date) GROUP BY v.capture_date, GameID
