-- uses: anchor_positions
WITH runs AS (
    SELECT *, lag(holding) OVER by_time AS holding_before, lead(created_at) OVER by_time AS next_at,
           count(*) FILTER (holding >= -1e-6) OVER by_time AS run
    FROM anchor_positions
    WHERE holding IS NOT NULL
    WINDOW by_time AS (PARTITION BY account_id, coin ORDER BY created_at, fill_id)
)
SELECT first(fill_id ORDER BY created_at, fill_id) AS first_fill_id, account_id, coin,
       min(created_at) AS started_at,
       last(next_at ORDER BY created_at, fill_id) AS ended_at,
       count(*) AS fill_count, min(holding) AS lowest_holding,
       (first(holding_before ORDER BY created_at, fill_id) > 1e-6) IS TRUE AS from_long
FROM runs
WHERE holding < -1e-6
GROUP BY account_id, coin, run
