-- The first line of each delivered CSV file, with short column names spelled out.
SELECT file_name, line_no AS header_no,
       [CASE n WHEN 'from' THEN 'from_addr' WHEN 'to' THEN 'to_addr'
               WHEN 'block' THEN 'block_number' ELSE n END
        FOR n IN string_split(coalesce(line_text, ''), ',')] AS names
FROM transfer_csv_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
