-- Every record of every valid landed page (copies once), with its position.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
SELECT run_id, page_no, fetched_at, i AS record_index,
       json_extract(body, '$.data[' || i || ']') AS rec
FROM p, range(n) t(i)
