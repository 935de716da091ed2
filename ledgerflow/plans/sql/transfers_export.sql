-- The stable tokens' raw transfers since 2023, values as stored.
SELECT 'eth' AS chain, symbol AS token, timezone('UTC', ts)::DATE AS date, ts, tx_hash, log_index,
       r.token_address, from_addr, to_addr, amount_raw, block_number
FROM raw_transfers r
JOIN token_configs t ON t.token_address = lower(r.token_address)
WHERE is_stable AND ts >= TIMESTAMPTZ '2023-01-01 00:00:00Z'
