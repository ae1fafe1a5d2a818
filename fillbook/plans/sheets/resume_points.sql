-- uses: valid_sheets, import_sheets
SELECT account_id,
       count(*) FILTER (is_open) AS open_rows,
       count(*) FILTER (NOT is_open) AS closed_rows,
       min(open_time) FILTER (is_open) AS first_open,
       max(close_time) AS last_close,
       least(first_open, last_close) AS resume_at
FROM valid_sheets LEFT JOIN import_sheets USING (account_id)
GROUP BY account_id
