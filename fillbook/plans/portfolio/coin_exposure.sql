-- uses: holding_values
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY coin ORDER BY balance DESC, account_id) AS place
    FROM holding_values
)
SELECT coin, count(*) AS open_trades,
       sum(greatest(balance, 0)) AS long_units, sum(greatest(-balance, 0)) AS short_units,
       sum(value_usd) AS net_value_usd, sum(pnl) AS unrealized_pnl,
       min(account_id) FILTER (place = 1 AND balance > 0) AS largest_holder,
       sum(balance) FILTER (place <= 10 AND balance > 0) / long_units AS top_ten_share
FROM placed
GROUP BY coin
