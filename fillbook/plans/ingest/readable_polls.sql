SELECT DISTINCT *
FROM price_polls
WHERE CASE WHEN json_valid(prices) THEN json_type(prices) = 'OBJECT' END
