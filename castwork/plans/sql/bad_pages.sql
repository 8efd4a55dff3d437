-- Invalid landed pages and wrongly typed records.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT run_id, page_no, fetched_at, i AS record_index,
             json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)
      WHERE n > 0)
SELECT run_id, page_no, fetched_at, 'invalid_json' AS reason, CAST(NULL AS INTEGER) AS record_index
FROM p WHERE NOT json_valid(body)
UNION ALL
SELECT run_id, page_no, fetched_at, 'bad_record', CAST(record_index AS INTEGER) FROM r
WHERE json_type(rec, '$.viewer_count') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
   OR json_type(rec, '$.is_mature') NOT IN ('BOOLEAN', 'NULL')
