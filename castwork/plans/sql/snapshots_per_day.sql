-- Rows, broadcasters and broadcasts per valid capture date.
SELECT CAST(try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS capture_date,
       count(*) AS rows,
       count(DISTINCT coalesce(StreamerUserID, '')) AS broadcasters,
       count(DISTINCT coalesce(StreamID, '')) AS streams
FROM stream_snapshots
WHERE regexp_full_match(Timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
