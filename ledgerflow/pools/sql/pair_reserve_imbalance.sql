-- The reserves of two-token pools, in tokens.
SELECT pool, block_number, own_ts AS block_timestamp_utc, tx_hash, log_index,
       uints[1]::DOUBLE / pow(10, decimals0) AS reserve0,
       uints[2]::DOUBLE / pow(10, decimals1) AS reserve1,
       reserve1 / nullif(reserve0, 0) AS reserve_ratio,
       CASE WHEN is_stable_pool THEN reserve0 / nullif(reserve0 + reserve1, 0) END AS token0_share
FROM unique_logs
JOIN leading_words USING (tx_hash, log_index)
JOIN pool_whitelist ON pool = contract
WHERE event_kind = 'sync' AND len(uints) >= 2
