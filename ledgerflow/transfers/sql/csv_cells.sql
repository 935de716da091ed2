-- Every data line of a delivered CSV file as a map from column name to non-empty cell.
WITH cut AS (
    SELECT file_name, line_no, names, string_split(line_text, ',') AS cells
    FROM transfer_csv_lines
    JOIN csv_headers USING (file_name)
    WHERE line_no > header_no AND line_text <> ''
), mapped AS (
    SELECT file_name, line_no,
           map_from_entries([(n, nullif(cells[list_position(names, n)], ''))
                             FOR n IN list_distinct(names)]) AS cell
    FROM cut
)
SELECT file_name, line_no, cell, symbol,
       CASE WHEN regexp_full_match(cell['decimals'], '[0-9]{1,2}') THEN cell['decimals']::BIGINT
            ELSE t.decimals END AS decimals
FROM mapped
LEFT JOIN token_configs t ON t.token_address = lower(cell['token_address'])
