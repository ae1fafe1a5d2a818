-- uses: closed_trades
SELECT CASE WHEN close_month IS NULL AND coin IS NULL THEN 'total'
            WHEN close_month IS NULL THEN 'coin'
            WHEN coin IS NULL THEN 'month' ELSE 'month_coin' END AS grain,
       close_month, coin, count(*) AS trade_count, count(DISTINCT account_id) AS account_count,
       count(*) FILTER (pnl > 1e-6) AS wins, sum(pnl) AS realized_pnl, sum(investment) AS investment
FROM closed_trades
GROUP BY CUBE (close_month, coin)
HAVING count(*) > 0
