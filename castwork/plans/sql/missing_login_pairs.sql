-- Snapshot (user id, login) pairs absent from the dimension's (id, login) pairs.
SELECT DISTINCT coalesce(StreamerUserID, '') AS StreamerUserID,
       coalesce(StreamerLoginName, '') AS StreamerLoginName
FROM stream_snapshots
WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'
EXCEPT
SELECT id, login FROM user_profiles
