-- The first 20 staging rows ordered by all 14 columns, NULL first.
SELECT * FROM stream_snapshots
ORDER BY Timestamp NULLS FIRST, StreamID NULLS FIRST, StreamerUserID NULLS FIRST,
  StreamerLoginName NULLS FIRST, StreamerDisplayName NULLS FIRST, StreamerStartTime NULLS FIRST,
  StreamerTitle NULLS FIRST, GameID NULLS FIRST, GameName NULLS FIRST, StreamType NULLS FIRST,
  StreamLanguage NULLS FIRST, Maturity NULLS FIRST, ThumbnailURL NULLS FIRST, ViewerCount NULLS FIRST
LIMIT 20
