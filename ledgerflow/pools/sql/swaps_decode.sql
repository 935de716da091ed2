-- The five words of each swap.
SELECT lower(pool_address) AS pool, block_number, block_timestamp_utc, tx_hash, log_index,
       try_cast(ints[1] AS DECIMAL(38, 0)) AS amount0,
       try_cast(ints[2] AS DECIMAL(38, 0)) AS amount1, uints[3] AS sqrt_price_x96,
       try_cast(uints[4] AS DECIMAL(38, 0)) AS liquidity,
       try_cast(ints[5] AS DECIMAL(38, 0)) AS tick,
       pow(uints[3]::DOUBLE / pow(2, 96), 2) AS price_token1_per_token0
FROM swap_logs_extract
LEFT JOIN leading_words USING (tx_hash, log_index)
