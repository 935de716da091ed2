-- The manifest, but for its content hash and schema version, whose form is free.
SELECT source_file, if(count(symbol) = 0, 'failed', 'ok') AS status, count(*) AS row_count,
       count(symbol) AS good_rows, count(*) - count(symbol) AS quarantined_rows,
       min(ts) AS min_ts, max(ts) AS max_ts,
       min(block_number) AS min_block, max(block_number) AS max_block
FROM raw_transfers r
LEFT JOIN token_configs t ON t.token_address = lower(r.token_address)
GROUP BY source_file
