-- The first valid entry of each pool, with symbols turned into addresses.
WITH resolved AS (
    SELECT lower(address) AS pool,
           coalesce((SELECT min(token_address) FROM token_configs
                     WHERE lower(p.token0) IN (lower(symbol), lower(alt_symbol))),
                    lower(p.token0)) AS token0,
           coalesce((SELECT min(token_address) FROM token_configs
                     WHERE lower(p.token1) IN (lower(symbol), lower(alt_symbol))),
                    lower(p.token1)) AS token1,
           coalesce(fee, 0) AS fee_tier, coalesce(p.decimals0, 18) AS decimals0,
           coalesce(p.decimals1, 18) AS decimals1, source_key
    FROM pool_configs p
), pegged AS (
    SELECT token_address FROM token_configs WHERE is_stable
)
SELECT *, token0 IN (FROM pegged) AND token1 IN (FROM pegged) AS is_stable_pool
FROM resolved
WHERE pool <> '' AND token0 LIKE '0x%' AND token1 LIKE '0x%'
QUALIFY row_number() OVER (PARTITION BY pool ORDER BY source_key) = 1
