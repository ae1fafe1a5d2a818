-- uses: load_fills
SELECT coin, account_id, (sum(count(*)) OVER (PARTITION BY coin))::BIGINT AS coin_fills,
       count(*) AS estimated_fills
FROM load_fills
GROUP BY coin, account_id
QUALIFY 20 * estimated_fills >= coin_fills
