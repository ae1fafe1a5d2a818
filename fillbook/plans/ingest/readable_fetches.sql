SELECT *, 1 = row_number() OVER (
           PARTITION BY account_id, window_start_ms, page ORDER BY fetched_at DESC, fetch_id DESC
       ) AS is_newest
FROM (SELECT DISTINCT * FROM fill_pages)
WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.items') = 'ARRAY' END
