-- uses: priced_fills, anchor_positions
WITH flagged AS (
    SELECT f.*, holding, coalesce(abs(holding * price_usd) < 1, false) AS closes_trade
    FROM priced_fills f JOIN anchor_positions USING (account_id, fill_id)
), opened AS (
    SELECT *, lag(closes_trade, 1, true) OVER (PARTITION BY account_id, coin ORDER BY seq) AS opens_trade
    FROM flagged
), numbered AS (
    SELECT *, count(*) FILTER (opens_trade) OVER (PARTITION BY account_id, coin ORDER BY seq) AS trade_no
    FROM opened
)
SELECT *,
       CASE WHEN cash_usd IS NOT NULL THEN sum(cash_usd) OVER trade END AS trade_cash,
       CASE WHEN quantity IS NOT NULL THEN sum(quantity) OVER trade END AS trade_quantity,
       greatest((epoch_us(lead(created_at) OVER trade) - epoch_us(created_at)) / 1e6, 0.001) AS held_seconds
FROM numbered
WINDOW trade AS (PARTITION BY account_id, coin, trade_no ORDER BY seq)
