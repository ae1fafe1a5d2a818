-- uses: closed_trades
WITH listed AS (
    SELECT *, 'best' AS list_name,
           row_number() OVER (PARTITION BY coin ORDER BY pnl DESC, open_fill_id) AS place
    FROM closed_trades WHERE unpriced_fills = 0
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY coin ORDER BY pnl, open_fill_id)
    FROM closed_trades WHERE unpriced_fills = 0
)
SELECT coin, list_name, place::INT AS place, account_id, open_fill_id, open_time, close_time,
       investment, pnl
FROM listed
WHERE place <= 10
