-- uses: rebuild_trades, numbered_fills with rated_fills := market_rated_fills
SELECT *
FROM rebuild_trades
JOIN (
    SELECT account_id, coin, trade_no, count(cash_usd) FILTER (lacks_own_rate) AS fallback_fills
    FROM numbered_fills
    GROUP BY ALL
) USING (account_id, coin, trade_no)
