-- Broadcasters listed in landed pages without a profile.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)
      WHERE n > 0)
SELECT DISTINCT coalesce(json_extract_string(rec, '$.user_id'), '') AS StreamerUserID FROM r
EXCEPT SELECT id FROM user_profiles
