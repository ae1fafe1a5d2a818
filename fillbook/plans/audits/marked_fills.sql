-- uses: priced_fills, mark_history
SELECT f.*, marked_at, mark_usd
FROM priced_fills f ASOF JOIN mark_history m ON f.coin = m.coin AND f.created_at >= m.marked_at
