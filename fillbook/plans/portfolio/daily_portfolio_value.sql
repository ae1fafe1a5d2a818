-- uses: load_fills, used_quotes, load_balances, mark_history
WITH days AS (
    SELECT day_start::DATE AS value_date, (day_start + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS day_end
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) days(day_start)
), coins AS (
    SELECT account_id, coin, min(created_at) AS first_at
    FROM load_fills ANTI JOIN used_quotes USING (account_id, coin)
    GROUP BY ALL
), held AS (
    SELECT c.account_id, c.coin, value_date, day_end,
           coalesce(any_value(balance), 0) - coalesce(sum(quantity), 0) AS holding
    FROM coins c
    JOIN days ON first_at < day_end
    LEFT JOIN load_balances b ON b.account_id = c.account_id AND b.currency = c.coin
    LEFT JOIN load_fills f ON f.account_id = c.account_id AND f.coin = c.coin AND created_at >= day_end
    GROUP BY ALL
)
SELECT account_id, value_date,
       count(*) FILTER (abs(holding) > 1e-6) AS coins_held,
       count(*) FILTER (abs(holding) > 1e-6 AND mark_usd IS NULL) AS unmarked_coins,
       coalesce(sum(holding * mark_usd) FILTER (abs(holding) > 1e-6), 0) AS value_usd
FROM held ASOF LEFT JOIN mark_history m ON held.coin = m.coin AND day_end >= marked_at
GROUP BY account_id, value_date
