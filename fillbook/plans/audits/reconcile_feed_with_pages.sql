-- uses: load_fills, ingest_fill_pages
WITH accounts AS (
    SELECT account_id, min(created_at) AS feed_start
    FROM load_fills SEMI JOIN ingest_fill_pages USING (account_id)
    GROUP BY account_id
), compared AS (
    SELECT account_id, fill_id, coalesce(f.created_at, p.created_at) AS created_at,
           CASE WHEN p.seq IS NULL THEN 'feed_only' WHEN f.seq IS NULL THEN 'pages_only'
                ELSE 'differs' END AS finding,
           CASE WHEN finding = 'differs' THEN concat_ws(',',
               CASE WHEN f.created_at <> p.created_at THEN 'created_at' END,
               CASE WHEN f.symbol IS DISTINCT FROM p.symbol THEN 'symbol' END,
               CASE WHEN f.is_buy <> (p.side IS NOT DISTINCT FROM 'buy') THEN 'is_buy' END,
               CASE WHEN (f.price IS NULL) <> (p.price IS NULL)
                      OR abs(f.price - p.price) > 1e-9 * greatest(abs(f.price), abs(p.price))
                    THEN 'price' END,
               CASE WHEN (f.size IS NULL) <> (p.size IS NULL)
                      OR abs(f.size - p.size) > 1e-9 * greatest(abs(f.size), abs(p.size))
                    THEN 'size' END
           ) END AS differing
    FROM load_fills f FULL JOIN ingest_fill_pages p USING (account_id, fill_id)
)
SELECT compared.*
FROM compared JOIN accounts USING (account_id)
WHERE finding = 'feed_only' OR (finding = 'pages_only' AND created_at >= feed_start)
   OR differing <> ''
