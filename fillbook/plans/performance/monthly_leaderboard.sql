-- uses: closed_trades
WITH months AS (
    SELECT close_month, account_id, count(*) AS trade_count, sum(pnl) AS realized_pnl,
           sum(t.investment) AS investment, sum(pnl) / sum(t.investment) AS capital_return
    FROM closed_trades t
    WHERE unpriced_fills = 0 AND t.investment >= 1
    GROUP BY close_month, account_id
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY close_month ORDER BY round(capital_return, 9) DESC, account_id
           ) AS place
    FROM months
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked earlier ON earlier.account_id = ranked.account_id
                        AND earlier.close_month = ranked.close_month - INTERVAL 1 MONTH
