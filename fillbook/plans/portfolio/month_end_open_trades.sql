-- uses: valued_trades, numbered_fills, mark_history
WITH statements AS (
    SELECT month_start AT TIME ZONE 'UTC' AS statement_at
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) m(month_start)
), restated AS (
    SELECT statement_at, account_id, coin, t.trade_no,
           count(*) FILTER (f.trade_no = t.trade_no AND created_at < statement_at) AS fill_count,
           coalesce(sum(cash_usd) FILTER (f.trade_no = t.trade_no AND created_at < statement_at), 0)
               AS net_cash,
           any_value(balance) - coalesce(sum(quantity) FILTER (created_at >= statement_at), 0)
               AS holding
    FROM valued_trades t
    JOIN statements ON open_time < statement_at AND coalesce(close_time, 'infinity') >= statement_at
    JOIN numbered_fills f USING (account_id, coin)
    WHERE quote_fills IS NULL
    GROUP BY statement_at, account_id, coin, t.trade_no
)
SELECT r.*, mark_usd, net_cash + holding * mark_usd AS pnl
FROM restated r ASOF LEFT JOIN mark_history m ON r.coin = m.coin AND statement_at >= marked_at
