-- uses: readable_polls, poll_prices
SELECT coin, mark_usd, fetched_at
FROM poll_prices
WHERE poll_id = (SELECT poll_id FROM readable_polls ORDER BY fetched_at DESC, poll_id DESC LIMIT 1)
