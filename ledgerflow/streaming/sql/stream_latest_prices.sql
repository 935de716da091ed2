-- Each feed's last price.
SELECT symbol, price_scaled, block_number, block_timestamp_utc, tx_hash, log_index
FROM oracle_prices
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY block_timestamp_utc DESC, block_number DESC, log_index DESC, tx_hash DESC) = 1
