-- Distinct snapshot broadcaster ids that have a profile.
SELECT DISTINCT coalesce(StreamerUserID, '') AS StreamerUserID
FROM stream_snapshots
WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'
INTERSECT
SELECT id FROM user_profiles
