-- The share of nulls in each standard column.
WITH shares AS (
    SELECT 'parquet' AS input, avg((COLUMNS(*) IS NULL)::DOUBLE) FROM transfers_standardize
    UNION ALL
    SELECT 'csv', avg((COLUMNS(* EXCLUDE (file_name, line_no)) IS NULL)::DOUBLE)
    FROM csv_files_standardize
)
SELECT input, column_name, false AS is_missing, null_share
FROM shares UNPIVOT INCLUDE NULLS (null_share FOR column_name IN (COLUMNS(* EXCLUDE (input))))
