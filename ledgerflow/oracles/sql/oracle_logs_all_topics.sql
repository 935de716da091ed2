-- All logs of the configured aggregators and proxies.
SELECT address AS feed_address, block_number, own_ts AS block_timestamp_utc, tx_hash, log_index,
       topics[1] AS topic0, data,
       CASE WHEN regexp_full_match(data, '0x([0-9a-fA-F]{2})*')
            THEN unhex(data[3:]) END AS data_bytes
FROM unique_logs
WHERE contract IN (SELECT unnest([aggregator, proxy]) FROM oracle_feeds)
  AND timezone('UTC', own_ts)::DATE BETWEEN '2023-01-01' AND '2025-12-31'
