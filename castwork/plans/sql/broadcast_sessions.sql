-- One row per broadcast over staging rows with a valid capture time.
WITH c AS (
  SELECT DISTINCT try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') AS captured_at,
    coalesce(StreamID, '') AS StreamID, coalesce(StreamerUserID, '') AS StreamerUserID,
    coalesce(GameID, '') AS GameID, CASE WHEN regexp_full_match(ViewerCount, '[0-9]{1,18}') THEN CAST(ViewerCount AS BIGINT) END AS viewers
  FROM stream_snapshots
  WHERE regexp_full_match(Timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND Maturity IN ('True', 'False', ''))
SELECT StreamID, arg_max(StreamerUserID, (captured_at, StreamerUserID)) AS StreamerUserID,
  min(captured_at) AS first_capture, max(captured_at) AS last_capture, count(*) AS captures,
  count(DISTINCT GameID) AS games, max(viewers) AS peak_viewers, avg(viewers) AS mean_viewers
FROM c WHERE captured_at IS NOT NULL GROUP BY StreamID
