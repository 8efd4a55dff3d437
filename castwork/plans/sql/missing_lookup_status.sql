-- Lookup status of each missing broadcaster.
WITH m AS (
  SELECT DISTINCT coalesce(StreamerUserID, '') AS k FROM stream_snapshots
  WHERE coalesce(StreamerUserID, '') <> 'StreamerUserID'
  EXCEPT SELECT id FROM user_profiles),
l AS (SELECT DISTINCT id, fetched_at, body FROM user_lookups),
c AS (
  SELECT id, count(*) AS responses,
    bool_or(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY'
            AND json_array_length(body, '$.data') > 0
            AND coalesce(json_type(body, '$.data[0].view_count') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
            ELSE false END) AS ok,
    bool_or(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY'
            AND json_array_length(body, '$.data') = 0 ELSE false END) AS empty
  FROM l GROUP BY id)
SELECT m.k AS StreamerUserID, coalesce(c.responses, 0) AS responses,
  CASE WHEN c.ok THEN 'resolved' WHEN c.empty THEN 'empty'
       WHEN c.responses > 0 THEN 'failed' ELSE 'not_requested' END AS status
FROM m LEFT JOIN c ON c.id = m.k
