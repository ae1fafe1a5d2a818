-- uses: ingest_fill_pages, history_start with fills := ingest_fill_pages
SELECT f.*, string_split(symbol, '-')[1] AS coin, string_split(symbol, '-')[2] AS quote,
       side IS NOT DISTINCT FROM 'buy' AS is_buy,
       CASE WHEN side = 'buy' THEN size ELSE -size END AS quantity
FROM ingest_fill_pages f JOIN history_start USING (account_id)
WHERE symbol IS NOT NULL
  AND created_at >= start_at AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
