-- Sanctions, freeze and peg features of each transfer.
SELECT tx_hash, log_index, block_number, ts AS block_timestamp_utc, token, amount_norm, from_addr,
       to_addr, category, direction,
       EXISTS (SELECT 1 FROM sanctions_collect WHERE address = from_addr)
       OR EXISTS (SELECT 1 FROM sanctions_collect WHERE address = to_addr) AS direct_sanctions_risk,
       EXISTS (SELECT 1 FROM freeze_events f
               WHERE subject = from_addr AND f.block_number <= t.block_number)
       OR EXISTS (SELECT 1 FROM freeze_events f
                  WHERE subject = to_addr AND f.block_number <= t.block_number)
           AS freeze_event_risk,
       CASE WHEN t.is_stable THEN try((abs(price - 1) * 10000)::DECIMAL(38, 9)) END
           AS oracle_deviation_bps,
       NULL::DECIMAL(38, 9) AS liquidity_risk_score
FROM unique_transfers t
JOIN token_configs USING (token_address)
ASOF LEFT JOIN closing_prices c ON c.symbol = feed_symbol AND ts >= price_ts
WHERE ts BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00Z' AND TIMESTAMPTZ '2025-12-31 00:00:00Z'
