-- uses: closed_trades, numbered_fills
SELECT account_id, coin, trade_no, min(f.quote) AS quote, pnl,
       sum(-quantity * price) AS pnl_in_quote, arg_min(rate, seq) AS entry_rate,
       pnl_in_quote * entry_rate AS coin_effect, pnl - coin_effect AS rate_effect
FROM closed_trades JOIN numbered_fills f USING (account_id, coin, trade_no)
WHERE unpriced_fills = 0
GROUP BY account_id, coin, trade_no, pnl
HAVING count(DISTINCT f.quote) = 1 AND min(f.quote) NOT IN ('USDT', 'USDC')
