-- uses: load_fills, resume_points, import_sheets, rebuild_trades
WITH periods AS (
    SELECT account_id, min(created_at) AS feed_start, last_close
    FROM load_fills JOIN resume_points USING (account_id)
    GROUP BY ALL
), listed AS (
    SELECT account_id, coin, count(*) AS trades, count(*) - count(pnl) AS unread, sum(pnl) AS pnl
    FROM import_sheets JOIN periods USING (account_id)
    WHERE coin IS NOT NULL AND close_time BETWEEN feed_start AND last_close
    GROUP BY ALL
), rebuilt AS (
    SELECT account_id, coin, count(*) AS trades, sum(pnl) AS pnl
    FROM rebuild_trades JOIN periods USING (account_id)
    WHERE close_time BETWEEN feed_start AND last_close
    GROUP BY ALL
)
SELECT account_id, coin,
       coalesce(listed.trades, 0) AS sheet_trades, coalesce(rebuilt.trades, 0) AS rebuilt_trades,
       coalesce(unread, 0) AS unreadable_pnl,
       coalesce(listed.pnl, 0) AS sheet_pnl, coalesce(rebuilt.pnl, 0) AS rebuilt_pnl,
       sheet_pnl - rebuilt_pnl AS pnl_gap
FROM listed FULL JOIN rebuilt USING (account_id, coin)
