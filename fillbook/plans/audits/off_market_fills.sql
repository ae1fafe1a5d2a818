-- uses: marked_fills
SELECT fill_id, account_id, coin, quote, created_at, price_usd, marked_at, mark_usd,
       price_usd / mark_usd AS price_ratio
FROM marked_fills
WHERE created_at <= marked_at + INTERVAL 24 HOURS AND (price_ratio > 2 OR price_ratio < 0.5)
