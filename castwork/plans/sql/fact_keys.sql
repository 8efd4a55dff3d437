-- Distinct snapshot broadcaster ids (header rows dropped, NULL as '').
SELECT DISTINCT coalesce(StreamerUserID, '') AS StreamerUserID
FROM stream_snapshots
WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'
