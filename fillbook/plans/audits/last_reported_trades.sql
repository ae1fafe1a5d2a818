-- uses: rebuild_trades with load_fills := last_reported_fills, load_balances := last_reported_balances
SELECT * FROM rebuild_trades
