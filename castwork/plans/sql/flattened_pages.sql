-- Landed pages flattened into snapshot rows.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT run_id, fetched_at, json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)),
g AS (SELECT * FROM r
      WHERE coalesce(json_type(rec, '$.viewer_count') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(rec, '$.is_mature') IN ('BOOLEAN', 'NULL'), true))
SELECT run_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS Timestamp,
  coalesce(json_extract_string(rec, '$.id'), '') AS StreamID,
  coalesce(json_extract_string(rec, '$.user_id'), '') AS StreamerUserID,
  coalesce(json_extract_string(rec, '$.user_login'), '') AS StreamerLoginName,
  coalesce(json_extract_string(rec, '$.user_name'), '') AS StreamerDisplayName,
  coalesce(json_extract_string(rec, '$.started_at'), '') AS StreamerStartTime,
  coalesce(json_extract_string(rec, '$.title'), '') AS StreamerTitle,
  coalesce(json_extract_string(rec, '$.game_id'), '') AS GameID,
  coalesce(json_extract_string(rec, '$.game_name'), '') AS GameName,
  coalesce(json_extract_string(rec, '$.type'), '') AS StreamType,
  coalesce(json_extract_string(rec, '$.language'), '') AS StreamLanguage,
  CASE json_extract_string(rec, '$.is_mature') WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE '' END AS Maturity,
  coalesce(json_extract_string(rec, '$.thumbnail_url'), '') AS ThumbnailURL,
  coalesce(json_extract_string(rec, '$.viewer_count'), '') AS ViewerCount
FROM g
