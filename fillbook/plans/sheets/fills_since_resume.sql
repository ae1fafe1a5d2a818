-- uses: load_fills, resume_points, history_start
SELECT fill_id, account_id, coalesce(resume_at, h.start_at) AS start_at, created_at, symbol,
       quantity, price
FROM load_fills JOIN resume_points USING (account_id) JOIN history_start h USING (account_id)
WHERE created_at >= coalesce(resume_at, h.start_at)
  AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
