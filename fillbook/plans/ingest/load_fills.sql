WITH once AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(size) THEN size END AS size,
        CASE WHEN isfinite(funds) THEN funds END AS funds,
        CASE WHEN isfinite(fee) THEN fee END AS fee)
    FROM fills
    WHERE symbol IS NOT NULL
)
SELECT fill_id, account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY created_at, fill_id) AS seq,
       created_at, symbol,
       string_split(symbol, '-')[1] AS coin,
       string_split(symbol, '-')[2] AS quote,
       side IS NOT DISTINCT FROM 'buy' AS is_buy,
       CASE WHEN side = 'buy' THEN size ELSE -size END AS quantity,
       price, size, funds, fee, order_id, liquidity, landed_at
FROM once
