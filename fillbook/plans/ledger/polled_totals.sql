-- uses: final_readings, used_quotes
SELECT account_id, coin, polled_at, sum(balance) AS balance
FROM (SELECT *, currency AS coin FROM final_readings) ANTI JOIN used_quotes USING (account_id, coin)
WHERE coin IS NOT NULL
GROUP BY account_id, coin, polled_at
HAVING count(balance) = count(*)
