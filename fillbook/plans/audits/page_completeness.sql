-- uses: readable_fetches
WITH weeks AS (
    SELECT account_id, window_start_ms FROM fill_pages
    UNION
    SELECT account_id, unnest(range(min(window_start_ms), max(window_start_ms), 604800000))
    FROM fill_pages
    GROUP BY account_id
), tried AS (
    SELECT account_id, window_start_ms,
           count(DISTINCT fetch_id) FILTER (
               fetch_id NOT IN (SELECT fetch_id FROM readable_fetches)
           ) AS failed
    FROM fill_pages
    GROUP BY account_id, window_start_ms
), totals AS (
    SELECT *,
           CASE WHEN json_type(body, '$.totalPage') LIKE '%BIGINT'
                THEN greatest((body ->> 'totalPage')::BIGINT, 1) END AS total_pages,
           CASE WHEN json_type(body, '$.totalNum') LIKE '%BIGINT'
                THEN (body ->> 'totalNum')::BIGINT END AS total_items
    FROM readable_fetches
    WHERE is_newest
), got AS (
    SELECT account_id, window_start_ms, count(*) AS page_count,
           sum(json_array_length(body, '$.items'))::BIGINT AS item_count,
           first(total_pages ORDER BY page) AS expected_pages,
           first(total_items ORDER BY page) AS expected_items
    FROM totals
    GROUP BY account_id, window_start_ms
)
SELECT account_id, window_start_ms,
       CASE WHEN failed IS NULL THEN 'not_fetched'
            WHEN page_count IS NULL THEN 'unreadable'
            WHEN page_count = expected_pages AND item_count = expected_items THEN 'complete'
            ELSE 'mismatch' END AS status,
       expected_pages, coalesce(page_count, 0) AS pages_read,
       expected_items, coalesce(item_count, 0) AS items_read,
       coalesce(failed, 0) AS failed_fetches
FROM weeks
LEFT JOIN tried USING (account_id, window_start_ms)
LEFT JOIN got USING (account_id, window_start_ms)
