-- The logs that an extract accepts: delivered if their block is known, and else pending.
SELECT CASE WHEN event_kind = 'answer_updated'
                 AND contract IN (SELECT aggregator FROM oracle_feeds) THEN 'oracle'
            WHEN event_kind = 'swap' AND contract IN
                 (SELECT lower(p.address) FROM pool_configs p WHERE p.address <> '') THEN 'pool'
            WHEN event_kind = 'freeze' AND contract IN
                 (SELECT token_address FROM token_configs WHERE can_freeze) THEN 'freeze'
       END AS source,
       if(block_timestamp IS NULL, 'pending', 'delivered') AS status, contract AS emitter,
       block_number, block_timestamp AS block_timestamp_utc, tx_hash, log_index, topics, data
FROM unique_logs
LEFT JOIN chain_blocks USING (block_number)
WHERE source IS NOT NULL AND coalesce(block_timestamp >= '2023-01-01 00:00:00Z', true)
