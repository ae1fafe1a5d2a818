-- uses: holding_values, mark_history
WITH needed AS (
    SELECT coin, count(*) AS open_trades, mark_usd FROM holding_values GROUP BY ALL
)
SELECT needed.*, max(marked_at) AS last_marked_at, arg_max(m.mark_usd, marked_at) AS last_mark_usd
FROM needed LEFT JOIN mark_history m USING (coin)
GROUP BY ALL
