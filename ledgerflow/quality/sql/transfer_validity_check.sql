-- Bad values and duplicates in the transfers from Parquet and from CSV.
WITH inputs AS (
    SELECT 'parquet' AS input, * FROM transfers_standardize
    UNION ALL BY NAME SELECT 'csv' AS input, * FROM csv_files_standardize
)
SELECT input, count(chain) AS row_count, count(*) FILTER (amount_norm < 0) AS negative_amounts,
       row_count - count(amount_norm) AS null_amounts,
       row_count - count(*) FILTER (regexp_full_match(token_address, '0x[0-9a-fA-F]{40}'))
           AS bad_token_addresses,
       row_count - count(*) FILTER (regexp_full_match(from_addr, '0x[0-9a-fA-F]{40}'))
           AS bad_from_addresses,
       row_count - count(*) FILTER (regexp_full_match(to_addr, '0x[0-9a-fA-F]{40}'))
           AS bad_to_addresses,
       row_count - count(DISTINCT (tx_hash, log_index)) FILTER (chain IS NOT NULL)
           AS duplicate_rows,
       min(ts) AS min_ts, max(ts) AS max_ts,
       (row_count - count(ts)) / nullif(row_count, 0) AS null_ts_share
FROM (SELECT unnest(['parquet', 'csv']) AS input)
LEFT JOIN inputs USING (input)
GROUP BY input
