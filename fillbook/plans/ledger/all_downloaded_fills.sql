-- uses: ingest_fill_pages
SELECT * REPLACE (row_number() OVER (PARTITION BY account_id ORDER BY created_at, fill_id) AS seq),
       string_split(symbol, '-')[1] AS coin, string_split(symbol, '-')[2] AS quote,
       side IS NOT DISTINCT FROM 'buy' AS is_buy,
       CASE WHEN side = 'buy' THEN size ELSE -size END AS quantity
FROM ingest_fill_pages
WHERE symbol IS NOT NULL
