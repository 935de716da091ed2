-- Each log once, with its kind, and its block's time if that lies in the study period.
SELECT DISTINCT address, lower(address) AS contract, l.block_number,
       l.block_timestamp AS own_ts, b.block_timestamp_utc AS block_ts,
       transaction_hash AS tx_hash, log_index, topics, data, event_kind, policy_action
FROM event_logs l
LEFT JOIN event_topics ON topic0 = topics[1]
LEFT JOIN block_dimension b ON b.block_number = l.block_number AND block_date <= '2025-12-31'
