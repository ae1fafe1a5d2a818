WITH stepped AS (
    SELECT DISTINCT account_id, fill_id, created_at,
           (epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - 1 - epoch_us(created_at))
               // 604800000000 AS step
    FROM fills
    WHERE created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), unbroken AS (
    SELECT * FROM stepped QUALIFY step = dense_rank() OVER (PARTITION BY account_id ORDER BY step) - 1
)
SELECT account_id,
       coalesce(min(created_at), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS start_at,
       first(fill_id ORDER BY created_at, fill_id) AS first_fill_id,
       count(DISTINCT step) AS active_weeks,
       count(fill_id) AS fill_count
FROM (SELECT DISTINCT account_id FROM fills) LEFT JOIN unbroken USING (account_id)
GROUP BY account_id
