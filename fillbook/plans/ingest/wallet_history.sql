-- uses: final_readings
WITH flagged AS (
    SELECT *, balance IS DISTINCT FROM lag(balance) OVER by_time AS starts,
           row_number() OVER by_time AS place,
           count(*) OVER (PARTITION BY wallet_id) AS reading_count
    FROM final_readings
    WHERE balance IS NOT NULL
    WINDOW by_time AS (PARTITION BY wallet_id ORDER BY polled_at)
)
SELECT wallet_id, polled_at AS valid_from, lead(polled_at) OVER versions AS valid_to,
       account_id, currency, balance,
       coalesce(lead(place) OVER versions, reading_count + 1) - place AS readings
FROM flagged
WHERE starts
WINDOW versions AS (PARTITION BY wallet_id ORDER BY polled_at)
