-- uses: load_fills, load_balances
SELECT fill_id, f.account_id, coin, created_at,
       CASE WHEN quantity IS NOT NULL THEN sum(quantity) OVER so_far END AS running_quantity,
       CASE WHEN quantity IS NOT NULL
            THEN coalesce(balance, 0) - coalesce(sum(quantity) OVER afterwards, 0) END AS holding
FROM load_fills f
LEFT JOIN load_balances b ON b.account_id = f.account_id AND b.currency = f.coin
WINDOW so_far AS (PARTITION BY f.account_id, coin ORDER BY seq),
       afterwards AS (PARTITION BY f.account_id, coin ORDER BY seq
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
