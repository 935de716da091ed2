-- The pool's price against the ratio of the two oracle prices.
SELECT pool, block_timestamp_utc, tx_hash, log_index,
       price_token1_per_token0 * pow(10, decimals0 - decimals1) AS spot_price,
       token0_price_usd::DOUBLE / token1_price_usd::DOUBLE AS oracle_price,
       (spot_price / oracle_price - 1) * 10000 AS gap_bps
FROM swaps_usd
JOIN pool_whitelist USING (pool)
WHERE price_token1_per_token0 IS NOT NULL AND token0_price_usd > 0 AND token1_price_usd > 0
