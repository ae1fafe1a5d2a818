SELECT account_id, cells AS header
FROM sheet_rows
WHERE row_no = 1 AND list_has_all(cells, ['Coin', 'Investment', 'PNL', 'Open Time', 'Close Time'])
