-- The addresses in each download of each list.
SELECT DISTINCT list_name, collected_at,
       lower(unnest(regexp_extract_all(line_text, '0x[0-9a-fA-F]{40}'))) AS address
FROM sanction_lines
