-- Staging rows without header rows, NULL as '', with their capture date.
SELECT coalesce(Timestamp, '') AS Timestamp, coalesce(StreamID, '') AS StreamID,
  coalesce(StreamerUserID, '') AS StreamerUserID, coalesce(StreamerLoginName, '') AS StreamerLoginName,
  coalesce(StreamerDisplayName, '') AS StreamerDisplayName, coalesce(StreamerStartTime, '') AS StreamerStartTime,
  coalesce(StreamerTitle, '') AS StreamerTitle, coalesce(GameID, '') AS GameID,
  coalesce(GameName, '') AS GameName, coalesce(StreamType, '') AS StreamType,
  coalesce(StreamLanguage, '') AS StreamLanguage, coalesce(Maturity, '') AS Maturity,
  coalesce(ThumbnailURL, '') AS ThumbnailURL, coalesce(ViewerCount, '') AS ViewerCount,
  CASE WHEN regexp_full_match(Timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN CAST(try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS capture_date
FROM stream_snapshots
WHERE NOT coalesce(Timestamp = 'Timestamp' AND StreamID = 'StreamID', false)
