-- uses: rebuild_trades
SELECT *, (close_time AT TIME ZONE 'UTC')::DATE AS close_date,
       date_trunc('month', close_date)::DATE AS close_month,
       (epoch_us(close_time) - epoch_us(open_time)) / 1e6 AS hold_seconds
FROM rebuild_trades
WHERE close_time IS NOT NULL
