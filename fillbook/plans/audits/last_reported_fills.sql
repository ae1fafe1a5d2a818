-- uses: load_fills
SELECT * FROM load_fills WHERE landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
