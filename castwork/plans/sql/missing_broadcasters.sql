-- Distinct snapshot broadcaster ids without a profile.
SELECT DISTINCT coalesce(StreamerUserID, '') AS StreamerUserID
FROM stream_snapshots
WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'
EXCEPT
SELECT id FROM user_profiles
