-- The earliest usable landed profile per requested id.
WITH l AS (SELECT DISTINCT id, fetched_at, body FROM user_lookups),
v AS (
  SELECT id, fetched_at, body FROM l
  WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
    AND json_array_length(body, '$.data') > 0
    AND coalesce(json_type(body, '$.data[0].view_count') IN ('BIGINT', 'UBIGINT', 'NULL'), true)),
b AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)
SELECT id AS requested_id, fetched_at,
  coalesce(json_extract_string(body, '$.data[0].id'), '') AS id,
  coalesce(json_extract_string(body, '$.data[0].login'), '') AS login,
  coalesce(json_extract_string(body, '$.data[0].display_name'), '') AS display_name,
  coalesce(json_extract_string(body, '$.data[0].type'), '') AS type,
  coalesce(json_extract_string(body, '$.data[0].broadcaster_type'), '') AS broadcaster_type,
  coalesce(json_extract_string(body, '$.data[0].description'), '') AS description,
  coalesce(json_extract_string(body, '$.data[0].profile_image_url'), '') AS profile_image_url,
  coalesce(json_extract_string(body, '$.data[0].offline_image_url'), '') AS offline_image_url,
  coalesce(json_extract_string(body, '$.data[0].view_count'), '') AS view_count,
  coalesce(json_extract_string(body, '$.data[0].created_at'), '') AS created_at
FROM b
