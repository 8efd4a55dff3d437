-- Staging rows with NULL as '' (what a lossless text round trip returns).
SELECT coalesce(Timestamp, '') AS Timestamp, coalesce(StreamID, '') AS StreamID,
  coalesce(StreamerUserID, '') AS StreamerUserID, coalesce(StreamerLoginName, '') AS StreamerLoginName,
  coalesce(StreamerDisplayName, '') AS StreamerDisplayName, coalesce(StreamerStartTime, '') AS StreamerStartTime,
  coalesce(StreamerTitle, '') AS StreamerTitle, coalesce(GameID, '') AS GameID,
  coalesce(GameName, '') AS GameName, coalesce(StreamType, '') AS StreamType,
  coalesce(StreamLanguage, '') AS StreamLanguage, coalesce(Maturity, '') AS Maturity,
  coalesce(ThumbnailURL, '') AS ThumbnailURL, coalesce(ViewerCount, '') AS ViewerCount
FROM stream_snapshots
