-- Landed lookups that cannot be decoded, with the reason.
WITH l AS (SELECT DISTINCT id, fetched_at, body FROM user_lookups)
SELECT id, fetched_at,
  CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'bad_record' END AS reason
FROM l
WHERE NOT json_valid(body)
   OR (json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
       AND json_type(body, '$.data[0].view_count') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
