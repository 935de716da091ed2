-- Whether each delivered CSV file has the required columns and decimals for every row.
WITH counted AS (
    SELECT file_name, count(line_no) AS row_count,
           [c FOR c IN ['ts', 'tx_hash', 'from_addr', 'to_addr', 'amount_raw', 'block_number']
            IF NOT list_contains(names, c)] AS missing_columns,
           count(line_no) - count(decimals) AS unresolved_rows
    FROM csv_headers
    LEFT JOIN csv_cells USING (file_name)
    GROUP BY file_name, names
)
SELECT file_name,
       CASE WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN unresolved_rows > 0 THEN 'unresolved_decimals' ELSE 'ok' END AS status,
       row_count, missing_columns, unresolved_rows
FROM counted
