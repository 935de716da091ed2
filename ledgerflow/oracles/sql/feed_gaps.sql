-- Neighboring prices of a feed that lie more than a day apart.
WITH times AS (
    SELECT DISTINCT symbol, block_timestamp_utc AS ts
    FROM oracle_prices
    WHERE symbol IS NOT NULL AND price_scaled IS NOT NULL
), pairs AS (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_from, ts AS gap_to
    FROM times
)
SELECT *, (epoch_us(gap_to) - epoch_us(gap_from)) / 3600e6 AS gap_hours
FROM pairs
WHERE gap_hours > 24
