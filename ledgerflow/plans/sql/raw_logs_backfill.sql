-- The rows of each raw log table per day and emitter, with the last slice that covers the day.
WITH stored AS (
    SELECT 'fact_oracle_prices_raw' AS table_name, feed_address AS address, block_number,
           block_timestamp_utc
    FROM oracle_logs_extract
    UNION ALL SELECT 'fact_oracle_prices_raw_all', feed_address, block_number, block_timestamp_utc
    FROM oracle_logs_all_topics
    UNION ALL SELECT 'fact_swaps_raw', pool_address, block_number, block_timestamp_utc
    FROM swap_logs_extract
    UNION ALL SELECT 'fact_freeze_events', token, block_number, block_timestamp_utc
    FROM freeze_events
), dated AS (
    SELECT *, timezone('UTC', block_timestamp_utc)::DATE AS date FROM stored
)
SELECT table_name, date, lower(address) AS emitter,
       CASE WHEN date >= '2023-03-12' THEN 3 WHEN date <= '2023-03-10' THEN 2 ELSE 1 END::BIGINT
           AS slice_no,
       count(*) AS row_count, min(block_number) AS min_block, max(block_number) AS max_block
FROM dated
GROUP BY ALL
