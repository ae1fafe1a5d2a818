WITH once AS (
    SELECT *, count(*) AS copies,
           (isfinite(price) AND price > 0) IS TRUE AS good_price,
           (isfinite(size) AND size > 0) IS TRUE AS good_size
    FROM fills
    GROUP BY ALL
)
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS fill_date,
       sum(copies)::BIGINT AS delivered,
       count(*) AS fill_count,
       count(*) FILTER (
           symbol IS NULL OR symbol NOT LIKE '_%-%_' OR symbol LIKE '%-%-%'
           OR regexp_matches(symbol, '[ a-z]')
       ) AS bad_symbol,
       count(*) FILTER ((side IN ('buy', 'sell')) IS NOT TRUE) AS bad_side,
       count(*) FILTER (NOT good_price) AS bad_price,
       count(*) FILTER (NOT good_size) AS bad_size,
       count(*) FILTER (
           good_price AND good_size AND isfinite(funds)
           AND abs(funds - price * size) > 0.001 * (price * size)
       ) AS funds_mismatch,
       count(*) FILTER (landed_at > created_at + INTERVAL 15 MINUTES) AS late
FROM once
GROUP BY fill_date
