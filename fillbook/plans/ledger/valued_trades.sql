-- uses: numbered_fills, load_balances, load_marks, used_quotes
WITH measured AS (
    SELECT account_id, coin, trade_no,
           arg_min(fill_id, seq) AS open_fill_id,
           arg_min(created_at, seq) AS open_time,
           max(created_at) FILTER (closes_trade) AS close_time,
           sum(coalesce(-trade_cash, 0) * held_seconds) / sum(held_seconds) AS investment,
           coalesce(sum(cash_usd), 0) AS net_cash,
           count(*) - count(cash_usd) AS unpriced_fills
    FROM numbered_fills
    GROUP BY account_id, coin, trade_no
)
SELECT t.*, quote_fills, coalesce(b.balance, 0) AS balance, mark_usd,
       coalesce(b.balance, 0) * mark_usd AS value_usd,
       net_cash + CASE WHEN close_time IS NULL THEN value_usd ELSE 0 END AS pnl
FROM measured t
LEFT JOIN used_quotes USING (account_id, coin)
LEFT JOIN load_marks USING (coin)
LEFT JOIN load_balances b ON b.account_id = t.account_id AND b.currency = t.coin
