-- uses: rebuild_trades
WITH ages AS (
    SELECT coin,
           greatest(epoch_us(coalesce(close_time, TIMESTAMPTZ '2024-07-01 00:00:00+00'))
                    - epoch_us(open_time), 0) // 86400000000 AS age_days,
           count(*) AS trades, count(close_time) AS closed_trades
    FROM rebuild_trades
    GROUP BY ALL
), exposed AS (
    SELECT coin, age_days,
           (sum(trades) OVER (PARTITION BY coin ORDER BY age_days DESC))::BIGINT AS at_risk,
           closed_trades, trades - closed_trades AS open_trades
    FROM ages
)
SELECT *, product(1 - closed_trades / at_risk) OVER (PARTITION BY coin ORDER BY age_days)
          AS still_open_share
FROM exposed
