-- From each listing or release to the next one of either kind.
SELECT token, subject, block_number AS from_block, lead(block_number) OVER w AS to_block_excl,
       block_timestamp_utc AS from_ts, lead(block_timestamp_utc) OVER w AS to_ts_excl,
       action = 'blacklist_on' AS is_blacklisted
FROM freeze_events
WHERE action <> 'other'
WINDOW w AS (PARTITION BY token, subject ORDER BY block_number, log_index, tx_hash)
