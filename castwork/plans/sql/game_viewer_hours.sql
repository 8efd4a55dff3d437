-- Viewer-hours per capture date and game: viewers times the time to the broadcast's next capture, at most one hour.
WITH c AS (
  SELECT DISTINCT try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') AS captured_at,
    coalesce(StreamID, '') AS StreamID, coalesce(GameID, '') AS GameID,
    CASE WHEN regexp_full_match(ViewerCount, '[0-9]{1,18}') THEN CAST(ViewerCount AS BIGINT) END AS viewers
  FROM stream_snapshots
  WHERE regexp_full_match(Timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND Maturity IN ('True', 'False', '')),
v AS (SELECT * FROM c WHERE captured_at IS NOT NULL),
t AS (SELECT DISTINCT StreamID, captured_at FROM v),
n AS (SELECT StreamID, captured_at,
        lead(captured_at) OVER (PARTITION BY StreamID ORDER BY captured_at) AS next_at FROM t)
SELECT CAST(v.captured_at AS DATE) AS capture_date, GameID,
  CAST(coalesce(sum(CAST(viewers AS DECIMAL(20, 0))
        * CAST(least(coalesce(epoch_us(next_at) - epoch_us(v.captured_at), 0), 3600000000) AS DECIMAL(20, 0))), 0)
       / 3600000000 AS DOUBLE) AS viewer_hours
FROM v JOIN n USING (StreamID, captured_at)
GROUP BY 1, 2
