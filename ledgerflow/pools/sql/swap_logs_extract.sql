-- Swap logs of all configured pools.
SELECT address AS pool_address, block_number, block_ts AS block_timestamp_utc, tx_hash, log_index,
       topics, data
FROM unique_logs
WHERE event_kind = 'swap' AND block_ts IS NOT NULL
  AND contract IN (SELECT lower(p.address) FROM pool_configs p WHERE p.address <> '')
