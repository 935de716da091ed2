-- The features under the default weights.
SELECT tx_hash, log_index, f.token, oracle_deviation_bps, p.liquidity_risk_score,
       direct_sanctions_risk, freeze_event_risk,
       0.01 * coalesce(oracle_deviation_bps::DOUBLE, 0)
       + 0.5 * coalesce(p.liquidity_risk_score, 0) AS prs_score,
       direct_sanctions_risk::DOUBLE + 0.5 * freeze_event_risk::DOUBLE AS crs_score
FROM risk_features f
JOIN transfer_pool_state p USING (tx_hash, log_index)
