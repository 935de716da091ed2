-- The closest of all blocks to each reading.
WITH best AS (
    SELECT reading_id, observed_at,
           (SELECT min({distance: abs(epoch_us(block_timestamp_utc) - epoch_us(observed_at)),
                        ts: block_timestamp_utc, falling: -block_number})
            FROM block_dimension) AS block
    FROM pool_readings
)
SELECT reading_id, observed_at, -block.falling AS block_number, block.ts AS block_timestamp_utc,
       epoch_us(block.ts) - epoch_us(observed_at) AS offset_micros,
       coalesce(block.distance <= 30000000, false) AS within_30s
FROM best
