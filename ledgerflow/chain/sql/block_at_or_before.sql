-- The last block that is not after each reading.
SELECT reading_id, observed_at, block_number, block_timestamp_utc
FROM pool_readings
ASOF LEFT JOIN (
    SELECT block_timestamp_utc, max(block_number) AS block_number FROM block_dimension GROUP BY 1
) ON observed_at >= block_timestamp_utc
