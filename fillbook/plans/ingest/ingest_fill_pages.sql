-- uses: accepted_items
WITH placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY account_id ORDER BY created_at, window_start_ms, page DESC, item_no DESC
           ) AS place
    FROM accepted_items
    WHERE is_newest
), once AS (
    SELECT * FROM placed QUALIFY place = min(place) OVER (PARTITION BY account_id, fill_id)
)
SELECT account_id, fill_id, row_number() OVER (PARTITION BY account_id ORDER BY place) AS seq,
       created_at, symbol, side, price, size, funds
FROM once
