-- uses: load_fills, ingest_fill_pages
WITH batch AS (
    SELECT * FROM ingest_fill_pages WHERE symbol IS NOT NULL
), merged AS (
    SELECT account_id, fill_id, f.created_at, f.symbol, f.is_buy, f.price, f.size, f.funds,
           f.landed_at, CASE WHEN batch.seq IS NULL THEN 'feed' ELSE 'both' END AS origin
    FROM load_fills f LEFT JOIN batch USING (account_id, fill_id)
    UNION ALL
    SELECT account_id, fill_id, created_at, symbol, side IS NOT DISTINCT FROM 'buy', price, size,
           funds, NULL, 'pages'
    FROM batch ANTI JOIN load_fills USING (account_id, fill_id)
)
SELECT account_id, fill_id,
       row_number() OVER (PARTITION BY account_id ORDER BY created_at, fill_id) AS seq,
       * EXCLUDE (account_id, fill_id)
FROM merged
