-- Transfers and logs against the times of their blocks.
WITH claims AS (
    SELECT 'raw_transfers' AS table_name, block_number, ts FROM raw_transfers
    UNION ALL SELECT 'event_logs', block_number, block_timestamp FROM event_logs
)
SELECT table_name, timezone('UTC', ts)::DATE AS date, count(*) AS row_count,
       count(*) FILTER (block_timestamp IS NULL) AS missing_block_rows,
       count(DISTINCT block_number) FILTER (block_timestamp IS NULL) AS missing_blocks,
       count(*) FILTER (block_timestamp <> ts) AS time_mismatch_rows,
       max(abs(epoch_us(ts) - epoch_us(block_timestamp))) AS max_offset_micros
FROM claims
LEFT JOIN chain_blocks USING (block_number)
GROUP BY 1, 2
