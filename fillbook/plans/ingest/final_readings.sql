SELECT * REPLACE (NUMBER(balance) AS balance, NUMBER(available) AS available, NUMBER(holds) AS holds)
FROM wallet_polls
QUALIFY row_number() OVER (PARTITION BY wallet_id, polled_at ORDER BY reading_id DESC) = 1
