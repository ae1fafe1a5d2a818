-- uses: import_sheets, resume_points, trades_since_resume
WITH new_rows AS (
    SELECT t.*, true AS is_fresh
    FROM trades_since_resume t JOIN resume_points USING (account_id)
    WHERE (close_time <= last_close) IS NOT TRUE
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_no), row_no AS old_row_no, false AS is_fresh
    FROM import_sheets
    WHERE NOT is_open
)
SELECT account_id,
       2 + row_number() OVER (
           PARTITION BY account_id
           ORDER BY old_row_no NULLS FIRST, close_time DESC NULLS FIRST, open_time DESC, coin DESC,
                    open_fill_id DESC
       ) AS row_no,
       coin, investment, pnl, open_time, close_time, is_fresh
FROM new_rows
