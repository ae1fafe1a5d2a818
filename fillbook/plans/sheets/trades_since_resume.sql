-- uses: rebuild_trades with priced_fills := priced_since_resume, anchor_positions := positions_since_resume
SELECT * FROM rebuild_trades
