-- Distinct broadcasters and broadcasts listed per landed run.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT run_id, json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)
      WHERE n > 0),
c AS (SELECT run_id,
        count(DISTINCT coalesce(json_extract_string(rec, '$.user_id'), '')) AS broadcasters,
        count(DISTINCT coalesce(json_extract_string(rec, '$.id'), '')) AS streams
      FROM r GROUP BY run_id)
SELECT k.run_id, coalesce(c.broadcasters, 0) AS broadcasters, coalesce(c.streams, 0) AS streams
FROM (SELECT DISTINCT run_id FROM p) k LEFT JOIN c USING (run_id)
