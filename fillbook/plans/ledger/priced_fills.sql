-- uses: rated_fills
SELECT *, price * rate AS price_usd, -quantity * (price * rate) AS cash_usd
FROM rated_fills
