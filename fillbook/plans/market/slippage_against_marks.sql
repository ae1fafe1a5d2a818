-- uses: marked_fills
SELECT coin, CASE WHEN liquidity IN ('maker', 'taker') THEN liquidity ELSE 'other' END AS liquidity,
       count(*) AS fill_count, sum(size * mark_usd) AS volume_usd,
       sum(quantity * (price_usd - mark_usd)) AS cost_usd, 10000 * cost_usd / volume_usd AS cost_bps
FROM marked_fills
WHERE size > 0 AND created_at <= marked_at + INTERVAL 4 HOURS
  AND price_usd BETWEEN mark_usd / 2 AND mark_usd * 2
GROUP BY 1, 2
