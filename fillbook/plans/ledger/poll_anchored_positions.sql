-- uses: load_fills, anchor_positions, polled_totals
WITH anchored AS (
    SELECT f.*, p.polled_at, p.balance
    FROM load_fills f
    ASOF LEFT JOIN polled_totals p
        ON f.account_id = p.account_id AND f.coin = p.coin AND f.created_at <= p.polled_at
)
SELECT account_id, fill_id, polled_at,
       CASE WHEN polled_at IS NULL OR quantity IS NULL THEN today.holding
            ELSE balance - (
                SELECT coalesce(sum(later.quantity), 0)
                FROM load_fills later
                WHERE later.account_id = f.account_id AND later.coin = f.coin
                  AND later.seq > f.seq AND later.created_at <= f.polled_at
            ) END AS holding
FROM anchored f JOIN anchor_positions today USING (account_id, fill_id)
