-- Of a feed's prices at one time, the last in chain order.
SELECT symbol, block_timestamp_utc AS price_ts, price_scaled AS price
FROM oracle_prices
QUALIFY row_number() OVER (PARTITION BY symbol, block_timestamp_utc
                           ORDER BY block_number DESC, log_index DESC, tx_hash DESC) = 1
