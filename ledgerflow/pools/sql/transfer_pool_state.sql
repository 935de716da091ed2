-- The last scored swap up to each transfer's block in a pool of its token.
WITH states AS (
    SELECT r.*, unnest([token0, token1]) AS token_address
    FROM liquidity_risk r
    JOIN pool_whitelist USING (pool)
), closes AS (
    SELECT token_address, pool, block_number AS swap_block, liquidity, liquidity_risk_score
    FROM states
    QUALIFY row_number() OVER (PARTITION BY token_address, block_number
                               ORDER BY log_index DESC, tx_hash DESC) = 1
)
SELECT tx_hash, log_index, block_number, token, pool, swap_block, liquidity, liquidity_risk_score
FROM unique_transfers t
ASOF LEFT JOIN closes c ON c.token_address = t.token_address AND block_number >= swap_block
