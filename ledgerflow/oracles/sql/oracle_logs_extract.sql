-- Price updates of the configured aggregators.
SELECT address AS feed_address, block_number, block_ts AS block_timestamp_utc, tx_hash, log_index,
       data
FROM unique_logs
WHERE event_kind = 'answer_updated' AND block_ts IS NOT NULL
  AND contract IN (SELECT aggregator FROM oracle_feeds)
