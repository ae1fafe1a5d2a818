-- uses: rebuild_trades, numbered_fills
SELECT account_id, coin, trade_no, pnl, coalesce(sum(fee * rate), 0) AS fees_usd,
       count(*) FILTER (fee IS NULL OR rate IS NULL) AS unknown_fees, pnl - fees_usd AS net_pnl
FROM rebuild_trades JOIN numbered_fills USING (account_id, coin, trade_no)
GROUP BY account_id, coin, trade_no, pnl
