-- The rows of the valid CSV files in the standard columns.
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(cell['ts'],
                     '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                     || '(Z| UTC|[+-]([01]\d|2[0-3]):[0-5]\d)?') AND cell['ts'] NOT LIKE '0000%'
            THEN try_cast(cell['ts'][:19] || if(length(cell['ts']) = 25, cell['ts'][20:], 'Z')
                          AS TIMESTAMPTZ) END AS ts,
       'eth' AS chain, cell['tx_hash'] AS tx_hash,
       CASE WHEN regexp_full_match(cell['log_index'], '[0-9]{1,18}')
            THEN cell['log_index']::BIGINT END AS log_index,
       coalesce(cell['token'], symbol, 'unknown') AS token,
       lower(cell['token_address']) AS token_address,
       lower(cell['from_addr']) AS from_addr, lower(cell['to_addr']) AS to_addr,
       cell['amount_raw'] AS amount_raw, decimals,
       CASE WHEN regexp_full_match(cell['amount_raw'], '-?[0-9]{1,78}')
            THEN cell['amount_raw']::DOUBLE / pow(10, decimals) END AS amount_norm,
       CASE WHEN regexp_full_match(cell['block_number'], '[0-9]{1,18}')
            THEN cell['block_number']::BIGINT END AS block_number
FROM csv_cells
JOIN csv_files_validate USING (file_name)
WHERE status = 'ok'
