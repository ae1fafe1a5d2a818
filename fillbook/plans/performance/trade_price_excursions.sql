-- uses: rebuild_trades, priced_fills, mark_history
SELECT t.account_id, t.coin, trade_no, price_usd AS entry_usd, count(mark_usd) AS mark_count,
       max(mark_usd) AS high_usd, first(marked_at ORDER BY mark_usd DESC, marked_at) AS high_at,
       min(mark_usd) AS low_usd, first(marked_at ORDER BY mark_usd, marked_at) AS low_at,
       CASE WHEN price_usd > 0 THEN high_usd / price_usd - 1 END AS max_rise,
       CASE WHEN price_usd > 0 THEN low_usd / price_usd - 1 END AS max_fall
FROM rebuild_trades t
JOIN priced_fills ON fill_id = open_fill_id
LEFT JOIN mark_history m
    ON m.coin = t.coin AND marked_at BETWEEN open_time AND coalesce(close_time, 'infinity')
GROUP BY t.account_id, t.coin, trade_no, price_usd
