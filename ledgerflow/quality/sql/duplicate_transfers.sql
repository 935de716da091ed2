-- Transfers stored more than once.
SELECT tx_hash, log_index, source_file, ts, count(*) AS copies, count(*) - 1 AS surplus
FROM raw_transfers
GROUP BY ALL
HAVING count(*) > 1
