-- uses: priced_fills
WITH lots AS (
    SELECT *, sum(size) OVER (PARTITION BY account_id, coin, is_buy ORDER BY seq) AS upto
    FROM priced_fills
    WHERE size > 0
)
SELECT b.fill_id AS buy_fill_id, s.fill_id AS sell_fill_id, account_id, coin,
       b.created_at AS bought_at, s.created_at AS sold_at,
       least(b.upto, s.upto) - greatest(b.upto - b.size, s.upto - s.size) AS matched_size,
       matched_size * b.price_usd AS cost_usd, matched_size * s.price_usd AS proceeds_usd,
       proceeds_usd - cost_usd AS gain_usd
FROM lots b JOIN lots s USING (account_id, coin)
WHERE b.is_buy AND NOT s.is_buy AND matched_size > 1e-6
