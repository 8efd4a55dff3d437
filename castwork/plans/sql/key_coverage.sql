-- Distinct dimension keys, distinct fact keys, fact keys without a profile.
WITH f AS (
  SELECT DISTINCT coalesce(StreamerUserID, '') AS k FROM stream_snapshots
  WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'),
d AS (SELECT DISTINCT id AS k FROM user_profiles)
SELECT (SELECT count(*) FROM d) AS dimension_keys,
       (SELECT count(*) FROM f) AS fact_keys,
       (SELECT count(*) FROM f WHERE k NOT IN (SELECT k FROM d)) AS missing_keys
