-- Both sides of each swap in dollars, at the listed aggregators' prices and at those rebuilt from
-- the proxy timeline. Products are worked out in whole billionths.
WITH prices AS (
    SELECT 'listed' AS basis, * FROM closing_prices
    UNION ALL
    SELECT 'rebuilt', symbol, block_timestamp_utc, price_scaled
    FROM oracle_prices_by_timeline
    QUALIFY row_number() OVER (PARTITION BY symbol, block_timestamp_utc
                               ORDER BY block_number DESC, log_index DESC, tx_hash DESC) = 1
), sides AS (
    SELECT s.*, basis, unnest([0, 1]) AS side, unnest([amount0, amount1]) AS amount,
           unnest([token0, token1]) AS token_address
    FROM swaps_decode s
    JOIN pool_whitelist USING (pool), unnest(['listed', 'rebuilt']) b(basis)
), priced AS (
    SELECT s.*, price, lpad(abs(amount)::VARCHAR, 39, '0') AS digits,
           39 - coalesce(decimals, 18) AS point,
           try_cast(if(amount < 0, '-', '') || digits[:point] || '.' || digits[point + 1:]
                    AS DECIMAL(38, 9)) AS norm
    FROM sides s
    LEFT JOIN token_configs t USING (token_address)
    ASOF LEFT JOIN prices c
        ON c.basis = s.basis AND c.symbol = feed_symbol AND block_timestamp_utc >= price_ts
), factors AS (
    SELECT *, replace(abs(norm)::VARCHAR, '.', '')::HUGEINT AS a,
           replace(abs(price)::VARCHAR, '.', '')::HUGEINT AS b, 1000000000::HUGEINT AS one
    FROM priced
), products AS (
    SELECT *, lpad(try(a * (b // one) + (a // one) * (b % one)
                       + ((a % one) * (b % one) + one // 2) // one)::VARCHAR, 40, '0') AS product
    FROM factors
), valued AS (
    SELECT *, try_cast(if((norm < 0) <> (price < 0), '-', '') || product[:31] || '.' || product[32:]
                       AS DECIMAL(38, 9)) AS usd,
           if(norm < 0, -usd, usd) AS notional
    FROM products
)
SELECT basis, x.pool, x.block_timestamp_utc, tx_hash, log_index, x.amount0, x.amount1,
       x.price_token1_per_token0, x.price AS token0_price_usd, y.price AS token1_price_usd,
       x.norm AS amount0_norm, y.norm AS amount1_norm, x.usd AS amount0_usd, y.usd AS amount1_usd,
       try(x.notional + y.notional) AS notional_usd
FROM valued x
JOIN valued y USING (basis, tx_hash, log_index)
WHERE x.side = 0 AND y.side = 1
