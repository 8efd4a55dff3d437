-- Per landed run: pages, good records, fetch span, rate and completeness.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
r AS (SELECT run_id, json_extract(body, '$.data[' || i || ']') AS rec
      FROM p, range(n) t(i)
      WHERE n > 0),
g AS (SELECT run_id, count(*) AS records FROM r
      WHERE coalesce(json_type(rec, '$.viewer_count') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(rec, '$.is_mature') IN ('BOOLEAN', 'NULL'), true)
      GROUP BY run_id),
last AS (SELECT run_id,
           CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data') = 'ARRAY', false)
             AND coalesce(json_extract_string(body, '$.pagination.cursor'), '') = '' ELSE false END AS complete
         FROM p QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no DESC, fetched_at DESC) = 1),
s AS (SELECT run_id, count(*) AS pages, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
      FROM p GROUP BY run_id)
SELECT s.run_id, s.pages, coalesce(g.records, 0) AS records, s.first_fetch, s.last_fetch,
  CASE WHEN epoch_us(s.last_fetch) > epoch_us(s.first_fetch)
       THEN coalesce(g.records, 0) / ((epoch_us(s.last_fetch) - epoch_us(s.first_fetch)) / 1e6) END AS rows_per_second,
  last.complete
FROM s LEFT JOIN g USING (run_id) JOIN last USING (run_id)
