-- uses: valid_sheets, import_sheets
WITH fields AS (
    SELECT account_id, row_no,
           unnest(['Investment', 'PNL', 'Open Time', 'Close Time']) AS heading,
           unnest([investment IS NULL, pnl IS NULL, open_time IS NULL, is_open]) AS is_missing
    FROM import_sheets
)
SELECT account_id, row_no, list_position(header, heading) AS column_no, heading,
       cells[column_no] AS cell, heading = 'Close Time' AS loses_row
FROM fields JOIN valid_sheets USING (account_id) JOIN sheet_rows USING (account_id, row_no)
WHERE is_missing AND cell <> ''
