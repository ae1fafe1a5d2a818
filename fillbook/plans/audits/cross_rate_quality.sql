-- uses: rated_fills, mark_history
WITH converted AS (
    SELECT f.*, mark_usd, abs(epoch_us(created_at) - epoch_us(rate_at)) / 1e6 AS distance
    FROM rated_fills f
    ASOF LEFT JOIN mark_history m ON f.quote = m.coin AND f.created_at >= m.marked_at
    WHERE quote NOT IN ('USDT', 'USDC')
)
SELECT quote, is_buy, count(*) AS fill_count, count(*) - count(rate) AS unrated,
       count(*) FILTER (distance > 3600) AS distant,
       avg(distance) AS mean_distance_seconds, max(distance) AS max_distance_seconds,
       avg(abs(rate / mark_usd - 1)) AS mean_deviation
FROM converted
GROUP BY quote, is_buy
