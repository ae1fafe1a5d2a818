-- uses: rebuild_trades
SELECT account_id,
       count(close_time) AS closed_trades,
       count(*) - count(close_time) AS open_trades,
       count(*) FILTER (unpriced_fills > 0) AS incomplete_trades,
       count(*) FILTER (close_time IS NULL AND pnl IS NULL) AS unvalued_trades,
       count(close_time) FILTER (pnl > 1e-6) AS wins,
       count(close_time) FILTER (pnl < -1e-6) AS losses,
       wins / nullif(closed_trades, 0) AS win_rate,
       avg(epoch_us(close_time) - epoch_us(open_time)) / 1e6 AS mean_hold_seconds,
       coalesce(sum(pnl) FILTER (close_time IS NOT NULL), 0) AS realized_pnl,
       coalesce(sum(pnl) FILTER (close_time IS NULL), 0) AS unrealized_pnl,
       coalesce(sum(investment) FILTER (close_time IS NULL), 0) AS open_investment
FROM rebuild_trades
GROUP BY account_id
