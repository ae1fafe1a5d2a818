-- uses: priced_fills
SELECT fill_id, account_id, coin, quote, prev_rate, next_rate, price_usd, cash_usd
FROM priced_fills
