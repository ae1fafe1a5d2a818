-- uses: last_reported_trades, rebuild_trades
SELECT account_id, open_fill_id, was.coin,
       CASE WHEN now.coin IS NULL THEN 'removed'
            WHEN now.close_time IS NULL THEN 'reopened'
            WHEN now.close_time <> was.close_time THEN 'moved'
            WHEN abs(now.pnl - was.pnl) > 0.01 OR abs(now.investment - was.investment) > 0.01
            THEN 'revalued' END AS restatement,
       was.close_time AS old_close_time, now.close_time AS new_close_time,
       was.pnl AS old_pnl,
       CASE WHEN now.close_time IS NOT NULL THEN now.pnl END AS new_pnl,
       was.investment AS old_investment,
       CASE WHEN now.close_time IS NOT NULL THEN now.investment END AS new_investment
FROM last_reported_trades was LEFT JOIN rebuild_trades now USING (account_id, open_fill_id)
WHERE was.close_time IS NOT NULL AND restatement IS NOT NULL
