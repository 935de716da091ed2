-- The blocks since 2023 with their UTC date and hour.
SELECT block_number, block_timestamp AS block_timestamp_utc,
       timezone('UTC', block_timestamp)::DATE AS block_date,
       hour(timezone('UTC', block_timestamp)) AS block_hour
FROM chain_blocks
WHERE block_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00Z'
