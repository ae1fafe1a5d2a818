-- uses: holding_values, mark_history
WITH span AS (
    SELECT generate_series(min(day_start), max(day_start), INTERVAL 1 DAY) AS days
    FROM (SELECT date_trunc('day', marked_at AT TIME ZONE 'UTC') AS day_start FROM mark_history)
), exposed AS (
    SELECT account_id, coin, value_usd, unnest((SELECT days FROM span)) AT TIME ZONE 'UTC' AS day_start
    FROM holding_values
    WHERE value_usd IS NOT NULL
), losses AS (
    SELECT account_id, day_start, count(*) AS trades, sum(value_usd) AS net_value,
           -sum(value_usd * coalesce(evening.mark_usd / morning.mark_usd - 1, 0)) AS loss
    FROM exposed e
    ASOF LEFT JOIN mark_history morning ON e.coin = morning.coin AND day_start >= morning.marked_at
    ASOF LEFT JOIN mark_history evening
        ON e.coin = evening.coin AND day_start + INTERVAL 24 HOURS >= evening.marked_at
    GROUP BY account_id, day_start
), tail AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC)
            <= ceil(count(*) OVER (PARTITION BY account_id) / 20)
)
SELECT account_id, max(trades) AS valued_trades, max(net_value) AS net_value_usd,
       max(loss) AS worst_loss, min(loss) AS loss_95, avg(loss) AS tail_mean_loss
FROM tail
GROUP BY account_id
