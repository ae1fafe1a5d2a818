-- uses: readable_fetches
WITH items AS (
    SELECT * EXCLUDE (body),
           unnest(json_extract(body, '$.items[*]')) AS item,
           generate_subscripts(json_extract(body, '$.items[*]'), 1) AS item_no
    FROM readable_fetches
)
SELECT * EXCLUDE (item),
       try_cast(item ->> 'tradeId' AS BIGINT) AS fill_id,
       epoch_ms(try_cast(item ->> 'createdAt' AS BIGINT)) AT TIME ZONE 'UTC' AS created_at,
       item ->> 'symbol' AS symbol,
       item ->> 'side' AS side,
       NUMBER(item ->> 'price') AS price,
       NUMBER(item ->> 'size') AS size,
       NUMBER(item ->> 'funds') AS funds
FROM items
WHERE json_type(item, '$.tradeId') IN ('BIGINT', 'UBIGINT')
  AND json_type(item, '$.createdAt') IN ('BIGINT', 'UBIGINT')
