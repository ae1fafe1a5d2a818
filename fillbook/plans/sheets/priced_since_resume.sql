-- uses: priced_fills, fills_since_resume
SELECT * FROM priced_fills SEMI JOIN fills_since_resume USING (fill_id)
