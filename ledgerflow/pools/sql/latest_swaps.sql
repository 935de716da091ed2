-- The ten newest swaps.
SELECT row_number() OVER (ORDER BY block_timestamp_utc DESC, block_number DESC, log_index DESC,
                                   tx_hash DESC) AS place,
       * EXCLUDE (sqrt_price_x96)
FROM swaps_decode
QUALIFY place <= 10
