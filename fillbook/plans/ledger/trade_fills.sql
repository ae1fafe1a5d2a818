-- uses: numbered_fills
SELECT fill_id, account_id, coin, trade_no, opens_trade, closes_trade, trade_cash, trade_quantity,
       held_seconds
FROM numbered_fills
