-- uses: load_fills, load_balances
WITH since AS (
    SELECT account_id, coin AS currency, sum(quantity) AS traded
    FROM load_fills
    WHERE landed_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
    GROUP BY ALL
)
SELECT account_id, currency, coalesce(balance, 0) - coalesce(traded, 0) AS balance
FROM load_balances FULL JOIN since USING (account_id, currency)
