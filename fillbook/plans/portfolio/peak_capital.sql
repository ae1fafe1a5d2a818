-- uses: numbered_fills, used_quotes
WITH states AS (
    SELECT account_id, coin, seq, NOT closes_trade AS running,
           greatest(0, -sum(cash_usd) OVER (PARTITION BY account_id, coin, trade_no ORDER BY seq))
               AS outlay
    FROM numbered_fills ANTI JOIN used_quotes USING (account_id, coin)
), every_coin AS (
    SELECT account_id, seq, coins.coin
    FROM states JOIN (SELECT DISTINCT account_id, coin FROM states) coins USING (account_id)
), totals AS (
    SELECT e.account_id, e.seq, coalesce(sum(outlay) FILTER (running), 0) AS outlay,
           count(*) FILTER (running) AS trades
    FROM every_coin e
    ASOF JOIN states s ON e.account_id = s.account_id AND e.coin = s.coin AND e.seq >= s.seq
    GROUP BY e.account_id, e.seq
)
SELECT account_id, max(outlay) AS peak_outlay, max(trades) AS peak_trades,
       arg_max(outlay, seq) AS final_outlay, arg_max(trades, seq) AS final_trades
FROM totals
GROUP BY account_id
