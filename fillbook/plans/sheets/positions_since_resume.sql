-- uses: anchor_positions with load_fills := priced_since_resume
SELECT * FROM anchor_positions
