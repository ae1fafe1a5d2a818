-- uses: rated_fills, mark_history
SELECT f.* REPLACE (coalesce(f.rate, mark_usd) AS rate), f.rate IS NULL AS lacks_own_rate
FROM rated_fills f
ASOF LEFT JOIN mark_history m ON f.quote = m.coin AND f.created_at >= m.marked_at
