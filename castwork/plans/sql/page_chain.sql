-- Per run: whether the landed pages form an unbroken cursor chain.
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
    THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END ELSE 0 END AS n
  FROM (SELECT DISTINCT run_id, page_no, fetched_at, body FROM stream_pages)),
m AS (SELECT *, max(page_no) OVER (PARTITION BY run_id) AS max_page,
        json_valid(body) AS valid,
        CASE WHEN json_valid(body)
             THEN coalesce(json_extract_string(body, '$.pagination.cursor'), '') <> '' ELSE false END AS has_cursor
      FROM p)
SELECT run_id, max(page_no) AS max_page, count(DISTINCT page_no) AS distinct_pages,
  count(DISTINCT page_no) < max(page_no) OR min(page_no) < 1 AS gaps,
  bool_and(CASE WHEN page_no < max_page THEN valid AND has_cursor ELSE valid AND NOT has_cursor END) AS cursors_ok
FROM m GROUP BY run_id
