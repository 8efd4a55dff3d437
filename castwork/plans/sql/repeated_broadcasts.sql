-- Broadcasts listed more than once within one run.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT run_id, page_no, json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)
      WHERE n > 0)
SELECT run_id, coalesce(json_extract_string(rec, '$.id'), '') AS StreamID, count(*) AS occurrences,
       min(page_no) AS first_page, max(page_no) AS last_page
FROM r GROUP BY 1, 2 HAVING count(*) > 1
