-- uses: load_fills, polled_totals
WITH paired AS (
    SELECT account_id, coin AS currency, polled_at AS from_time,
           lead(polled_at) OVER polls AS to_time,
           lead(balance) OVER polls - balance AS balance_change
    FROM polled_totals
    WINDOW polls AS (PARTITION BY account_id, coin ORDER BY polled_at)
), explained AS (
    SELECT p.*, coalesce(sum(quantity), 0) AS traded
    FROM paired p
    LEFT JOIN load_fills f ON f.account_id = p.account_id AND f.coin = p.currency
                          AND f.created_at > from_time AND f.created_at <= to_time
    GROUP BY ALL
)
SELECT *, balance_change - traded AS transferred FROM explained WHERE abs(transferred) > 1e-6
