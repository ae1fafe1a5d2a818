-- uses: valid_sheets
WITH picked AS (
    SELECT account_id, row_no,
           cells[list_position(header, 'Coin')] AS coin_cell,
           cells[list_position(header, 'Investment')] AS investment_cell,
           cells[list_position(header, 'PNL')] AS pnl_cell,
           cells[list_position(header, 'Open Time')] AS open_cell,
           cells[list_position(header, 'Close Time')] AS close_cell,
           replace(investment_cell, '$', '') AS investment_text,
           replace(pnl_cell, '$', '') AS pnl_text
    FROM sheet_rows JOIN valid_sheets USING (account_id)
    WHERE row_no >= 3
), times AS (
    SELECT cell, CASE
        WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d(\.\d{1,6})?')
        THEN try_strptime(cell, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f'])
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?')
        THEN try_strptime(translate(cell, 'TZ', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
    END AT TIME ZONE 'UTC' AS parsed
    FROM (SELECT open_cell AS cell FROM picked UNION SELECT close_cell FROM picked)
)
SELECT account_id, row_no, nullif(coin_cell, '') AS coin,
       NUMBER(investment_text) AS investment, NUMBER(pnl_text) AS pnl,
       opened.parsed AS open_time, closed.parsed AS close_time, closed.parsed IS NULL AS is_open
FROM picked
LEFT JOIN times opened ON opened.cell = open_cell
LEFT JOIN times closed ON closed.cell = close_cell
WHERE concat(coin_cell, investment_cell, pnl_cell, open_cell, close_cell) <> ''
