-- The loss of fixed-size orders against the pool's virtual reserves.
WITH depths AS (
    SELECT s.pool, s.block_timestamp_utc, tx_hash, log_index,
           unnest([10000, 100000])::BIGINT AS order_usd,
           CASE WHEN token0_price_usd > 0
                THEN liquidity * pow(2, 96) / sqrt_price_x96::DOUBLE * token0_price_usd
                     / pow(10, coalesce(a.decimals, decimals0)) END AS depth0_usd,
           CASE WHEN token1_price_usd > 0
                THEN liquidity * sqrt_price_x96::DOUBLE / pow(2, 96) * token1_price_usd
                     / pow(10, coalesce(b.decimals, decimals1)) END AS depth1_usd
    FROM swaps_decode s
    JOIN swaps_usd USING (tx_hash, log_index)
    JOIN pool_whitelist w ON w.pool = s.pool
    LEFT JOIN token_configs a ON a.token_address = token0
    LEFT JOIN token_configs b ON b.token_address = token1
    WHERE liquidity IS NOT NULL AND sqrt_price_x96 <> '0'
)
SELECT *, 10000 / (depth0_usd / order_usd + 1) AS sell0_slippage_bps,
       10000 / (depth1_usd / order_usd + 1) AS sell1_slippage_bps
FROM depths
