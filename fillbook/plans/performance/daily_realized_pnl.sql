-- uses: closed_trades
WITH days AS (
    SELECT account_id, close_date, count(*) AS closed_trades, sum(pnl) AS realized_pnl
    FROM closed_trades
    GROUP BY ALL
), curve AS (
    SELECT *,
           sum(realized_pnl) OVER (
               PARTITION BY account_id ORDER BY close_date RANGE INTERVAL 29 DAYS PRECEDING
           ) AS pnl_30d,
           sum(realized_pnl) OVER (PARTITION BY account_id ORDER BY close_date) AS cumulative_pnl
    FROM days
)
SELECT *, greatest(0, max(cumulative_pnl) OVER (PARTITION BY account_id ORDER BY close_date))
          - cumulative_pnl AS drawdown
FROM curve
