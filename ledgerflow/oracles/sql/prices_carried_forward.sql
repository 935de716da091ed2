-- The last known price at every whole hour.
WITH known AS (
    SELECT *, epoch_us(block_timestamp_utc) / 3600e6 AS hours
    FROM oracle_prices
    WHERE symbol IS NOT NULL AND price_scaled IS NOT NULL
), grid AS (
    SELECT symbol, unnest(generate_series(ceil(min(hours))::BIGINT, floor(max(hours))::BIGINT)) AS h
    FROM known
    GROUP BY symbol
)
SELECT g.symbol, to_timestamp(h * 3600) AS hour_ts,
       arg_max(price_scaled, (block_timestamp_utc, block_number, log_index, tx_hash)) AS price,
       max(block_timestamp_utc) AS price_ts, count(*) FILTER (hours > h - 1) AS ticks
FROM grid g
JOIN known k ON k.symbol = g.symbol AND hours <= h
GROUP BY g.symbol, h
