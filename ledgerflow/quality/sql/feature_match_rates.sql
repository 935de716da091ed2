-- Feature rows against transfers, and the share of each feature, per day.
SELECT date, count(*) AS transfer_count, count(block_timestamp_utc) AS feature_count,
       transfer_count = feature_count AS counts_agree,
       avg(direct_sanctions_risk::DOUBLE) AS sanctions_rate,
       avg(freeze_event_risk::DOUBLE) AS freeze_rate,
       count(oracle_deviation_bps) / feature_count AS oracle_rate
FROM unique_transfers
LEFT JOIN risk_features USING (tx_hash, log_index)
WHERE ts BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00Z' AND TIMESTAMPTZ '2025-12-31 00:00:00Z'
GROUP BY date
