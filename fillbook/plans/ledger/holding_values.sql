-- uses: valued_trades
SELECT account_id, coin, open_time, net_cash, balance, mark_usd, value_usd, pnl
FROM valued_trades
WHERE quote_fills IS NULL AND close_time IS NULL
