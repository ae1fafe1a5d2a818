-- uses: readable_polls
WITH entries AS (
    SELECT poll_id, fetched_at,
           unnest(json_keys(prices)) AS coin,
           unnest(json_extract_string(prices, '$.*')) AS price,
           generate_subscripts(json_keys(prices), 1) AS entry_no
    FROM readable_polls
)
SELECT poll_id, fetched_at, coin, NUMBER(price) AS mark_usd
FROM entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY poll_id, coin)
