-- Transactions, volume and addresses per hour, class and types.
SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_ts, token, category, direction,
       from_type, to_type, count(DISTINCT tx_hash) AS tx_count,
       coalesce(sum(amount_norm), 0) AS volume_sum,
       len(list_distinct(list(from_addr) || list(to_addr))) AS unique_addr
FROM transfers_classify
GROUP BY ALL
