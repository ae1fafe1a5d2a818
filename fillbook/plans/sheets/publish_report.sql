-- uses: rebuild_trades
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id
           ORDER BY close_time DESC NULLS FIRST, open_time DESC, coin DESC, open_fill_id DESC
       ) AS row_no,
       coin, investment, pnl,
       CASE WHEN investment >= 1 THEN pnl / investment END AS trade_return,
       strftime(open_time AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S.%f') AS open_text,
       coalesce(strftime(close_time AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S.%f'), '') AS close_text,
       NULL::VARCHAR AS notes
FROM rebuild_trades
