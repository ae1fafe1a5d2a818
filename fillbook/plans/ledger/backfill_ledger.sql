-- uses: rebuild_trades with load_fills := all_downloaded_fills
-- The result for a ledger that was empty before.
SELECT * EXCLUDE (trade_no), 'absent' AS prior_state FROM rebuild_trades
