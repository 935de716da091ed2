-- The intervals between a proxy's changes of aggregator.
SELECT contract AS proxy, lower('0x' || topics[3][27:]) AS aggregator, block_number AS from_block,
       coalesce(lead(block_number) OVER changes, 9223372036854775807) AS to_block_excl,
       own_ts AS from_ts, lead(own_ts) OVER changes AS to_ts_excl
FROM unique_logs
WHERE event_kind = 'aggregator_updated' AND contract IN (SELECT f.proxy FROM oracle_feeds f)
WINDOW changes AS (PARTITION BY contract ORDER BY block_number, log_index, tx_hash)
