-- uses: rebuild_trades, numbered_fills with anchor_positions := poll_anchored_positions
SELECT *
FROM rebuild_trades
JOIN (
    SELECT account_id, coin, trade_no, count(polled_at) AS anchored_fills
    FROM numbered_fills JOIN anchor_positions USING (account_id, fill_id)
    GROUP BY ALL
) USING (account_id, coin, trade_no)
