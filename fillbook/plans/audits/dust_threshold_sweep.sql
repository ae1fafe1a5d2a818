-- uses: numbered_fills, used_quotes
WITH flagged AS (
    SELECT *, (abs(holding * price_usd) < threshold_cents / 100) IS TRUE AS closes
    FROM (SELECT *, unnest([1, 10, 100, 1000]) AS threshold_cents FROM numbered_fills)
    ANTI JOIN used_quotes USING (account_id, coin)
), cut AS (
    SELECT *, count(*) FILTER (closes) OVER (
               PARTITION BY threshold_cents, account_id, coin ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS trade
    FROM flagged
), trades AS (
    SELECT threshold_cents, account_id, coin, trade, bool_or(closes) AS is_closed,
           count(*) AS fill_count, sum(cash_usd) AS pnl
    FROM cut
    GROUP BY ALL
)
SELECT threshold_cents, coin, count(*) AS trade_count,
       count(*) FILTER (is_closed) AS closed_trades,
       count(*) FILTER (is_closed AND fill_count = 1) AS single_fill_trades,
       coalesce(sum(pnl) FILTER (is_closed), 0) AS realized_pnl
FROM trades
GROUP BY threshold_cents, coin
