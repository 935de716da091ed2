-- The extent of each table of the risk build.
WITH names AS (
    SELECT unnest(['dim_blocks', 'fact_oracle_prices_raw', 'fact_swaps_raw', 'fact_freeze_events',
                   'fact_oracle_prices', 'v_prs_crs_features']) AS table_name
), stored (table_name, ts, block) AS (
    SELECT 'dim_blocks', block_timestamp_utc, block_number FROM block_dimension
    UNION ALL
    SELECT 'fact_oracle_prices_raw', block_timestamp_utc, block_number FROM oracle_logs_extract
    UNION ALL SELECT 'fact_swaps_raw', block_timestamp_utc, block_number FROM swap_logs_extract
    UNION ALL SELECT 'fact_freeze_events', block_timestamp_utc, block_number FROM freeze_events
    UNION ALL SELECT 'fact_oracle_prices', block_timestamp_utc, block_number FROM oracle_prices
    UNION ALL SELECT 'v_prs_crs_features', block_timestamp_utc, block_number FROM risk_features
)
SELECT table_name, 'ok' AS status, count(block) AS row_count, min(ts) AS min_ts,
       max(ts) AS max_ts, min(block) AS min_block, max(block) AS max_block
FROM names
LEFT JOIN stored USING (table_name)
GROUP BY table_name
