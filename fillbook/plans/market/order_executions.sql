-- uses: priced_fills
SELECT account_id, order_id, symbol, is_buy, count(*) AS fill_count,
       min(created_at) AS first_at, max(created_at) AS last_at,
       coalesce(sum(size) FILTER (size > 0), 0) AS filled_size,
       coalesce(sum(size) FILTER (size > 0 AND liquidity = 'maker'), 0) / nullif(filled_size, 0)
           AS maker_share,
       sum(price * size) FILTER (price > 0 AND size > 0) / sum(size) FILTER (price > 0 AND size > 0)
           AS mean_price,
       coalesce(sum(f.cash_usd), 0) AS cash_usd,
       count(*) - count(f.cash_usd) AS unpriced_fills
FROM priced_fills f
WHERE order_id IS NOT NULL
GROUP BY account_id, order_id, symbol, is_buy
