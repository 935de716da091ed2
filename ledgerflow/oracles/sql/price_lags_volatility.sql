-- Earlier prices and the spread of the last half hour, for every positive price.
WITH ticks AS (
    SELECT * FROM oracle_prices WHERE symbol IS NOT NULL AND price_scaled > 0
), closes AS (
    SELECT symbol, block_timestamp_utc AS ts, price_scaled AS price
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, block_timestamp_utc
                               ORDER BY block_number DESC, log_index DESC, tx_hash DESC) = 1
)
SELECT t.symbol, block_timestamp_utc, tx_hash, log_index, price_scaled,
       a.price AS price_lag_5m, b.price AS price_lag_30m, count(*) OVER recent AS ticks_30m,
       stddev_samp(price_scaled::DOUBLE) OVER recent AS volatility_30m
FROM ticks t
ASOF LEFT JOIN closes a ON a.symbol = t.symbol AND block_timestamp_utc - INTERVAL 5 MINUTE >= a.ts
ASOF LEFT JOIN closes b ON b.symbol = t.symbol AND block_timestamp_utc - INTERVAL 30 MINUTE >= b.ts
WINDOW recent AS (PARTITION BY t.symbol ORDER BY epoch_us(block_timestamp_utc)
                  RANGE 1799999999 PRECEDING)
