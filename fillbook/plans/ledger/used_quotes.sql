-- uses: load_fills
SELECT account_id, quote AS coin, count(*) AS quote_fills
FROM load_fills
WHERE quote IS NOT NULL
GROUP BY account_id, quote
