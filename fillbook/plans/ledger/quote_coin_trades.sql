-- uses: valued_trades
SELECT account_id, coin, trade_no, open_fill_id, open_time, close_time, investment, pnl,
       unpriced_fills, quote_fills
FROM valued_trades
WHERE quote_fills IS NOT NULL
