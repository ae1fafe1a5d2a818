SELECT account_id, currency,
       coalesce(sum(NUMBER(balance)), 0) AS balance,
       coalesce(sum(NUMBER(available)), 0) AS available,
       coalesce(sum(NUMBER(holds)), 0) AS holds,
       count(*) AS wallet_count,
       count(*) - count(NUMBER(wallets.balance)) AS unreadable_count
FROM wallets
WHERE currency IS NOT NULL
GROUP BY account_id, currency
