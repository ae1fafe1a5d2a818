-- uses: load_fills, used_quotes
WITH traded AS (SELECT account_id, coin, count(*) AS fill_count FROM load_fills GROUP BY ALL)
SELECT account_id, coin AS currency,
       CASE WHEN q.quote_fills IS NULL THEN 'reported'
            WHEN coin IN ('USDT', 'USDC') THEN 'stable_quote' ELSE 'mediary' END AS currency_role,
       coalesce(fill_count, 0) AS coin_fills, coalesce(q.quote_fills, 0) AS quote_fills
FROM traded FULL JOIN used_quotes q USING (account_id, coin)
