-- uses: load_balances, load_marks, used_quotes, holding_values
WITH valued AS (
    SELECT account_id, b.balance,
           b.balance * CASE WHEN coin IN ('USDT', 'USDC') THEN 1 ELSE m.mark_usd END AS worth,
           CASE WHEN coin IN ('USDT', 'USDC') THEN 'stable'
                WHEN quote_fills > 0 THEN 'mediary'
                WHEN open_time IS NOT NULL THEN 'open'
                WHEN abs(worth) < 1 THEN 'dust' ELSE 'untracked' END AS kind
    FROM (SELECT account_id, currency AS coin, balance FROM load_balances) b
    LEFT JOIN load_marks m USING (coin)
    LEFT JOIN used_quotes USING (account_id, coin)
    LEFT JOIN holding_values USING (account_id, coin)
)
SELECT account_id,
       coalesce(sum(worth) FILTER (kind = 'stable'), 0) AS stable_usd,
       coalesce(sum(worth) FILTER (kind = 'mediary'), 0) AS mediary_usd,
       coalesce(sum(worth) FILTER (kind = 'open'), 0) AS open_trade_usd,
       coalesce(sum(worth) FILTER (kind = 'dust'), 0) AS dust_usd,
       coalesce(sum(worth) FILTER (kind = 'untracked'), 0) AS untracked_usd,
       stable_usd + mediary_usd + open_trade_usd + dust_usd + untracked_usd AS total_usd,
       count(*) FILTER (worth IS NULL AND balance <> 0) AS unmarked_currencies
FROM valued
GROUP BY account_id
