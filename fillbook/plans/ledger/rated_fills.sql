-- uses: load_fills
WITH rates AS (
    SELECT * FROM load_fills
    WHERE quote = 'USDT' AND price IS NOT NULL AND coin NOT IN ('USDT', 'USDC')
)
SELECT f.*, earlier.price AS prev_rate, later.price AS next_rate,
       CASE WHEN f.quote IN ('USDT', 'USDC') THEN 1
            WHEN f.is_buy THEN earlier.price ELSE later.price END AS rate,
       CASE WHEN f.is_buy THEN earlier.created_at ELSE later.created_at END AS rate_at
FROM load_fills f
ASOF LEFT JOIN rates earlier
    ON f.account_id = earlier.account_id AND f.quote = earlier.coin AND f.seq > earlier.seq
ASOF LEFT JOIN rates later
    ON f.account_id = later.account_id AND f.quote = later.coin AND f.seq < later.seq
