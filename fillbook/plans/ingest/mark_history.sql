-- uses: poll_prices
SELECT coin, fetched_at AS marked_at,
       lead(fetched_at) OVER (PARTITION BY coin ORDER BY fetched_at) AS valid_to,
       arg_max(mark_usd, poll_id) AS mark_usd
FROM poll_prices
WHERE mark_usd > 0
GROUP BY coin, fetched_at
