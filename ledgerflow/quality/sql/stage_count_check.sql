-- Files, rows and duplicates per stage.
WITH stages (stage, source_file, tx_hash, log_index) AS (
    SELECT 'raw', source_file, tx_hash, log_index FROM raw_transfers
    UNION ALL SELECT 'std', source_file, tx_hash, log_index FROM standardized_by_file
    UNION ALL SELECT 'labeled', source_file, tx_hash, log_index FROM classified_by_file
    UNION ALL SELECT 'classified', source_file, tx_hash, log_index FROM classified_by_file
)
SELECT stage, count(DISTINCT source_file) AS file_count, count(tx_hash) AS row_count,
       count(DISTINCT tx_hash || ':' || log_index) AS distinct_logs,
       row_count - distinct_logs AS duplicate_rows,
       (SELECT count(*) FROM raw_transfers) - row_count AS rows_lost,
       (SELECT count(*) FROM raw_transfers) = row_count AS equals_raw
FROM (SELECT unnest(['raw', 'std', 'labeled', 'classified']) AS stage)
LEFT JOIN stages USING (stage)
GROUP BY stage
