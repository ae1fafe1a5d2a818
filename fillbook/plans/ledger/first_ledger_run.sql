-- uses: rebuild_trades with load_fills := downloaded_history
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY close_time NULLS LAST, open_time, coin, trade_no
       ) AS row_no,
       * EXCLUDE (account_id)
FROM rebuild_trades
