-- Swaps between two stable tokens and their distance from parity.
SELECT s.*, price_token1_per_token0 * pow(10, decimals0 - decimals1) AS price_adjusted,
       abs(price_adjusted - 1) * 10000 AS parity_gap_bps
FROM swaps_decode s
JOIN pool_whitelist USING (pool)
WHERE is_stable_pool
