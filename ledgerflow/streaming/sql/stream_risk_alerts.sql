-- Transfers with a sanctioned or blacklisted party.
WITH flagged AS (
    SELECT tx_hash, log_index, ts, t.token, t.from_addr, t.to_addr, amount_norm,
           EXISTS (SELECT 1 FROM sanctions_collect WHERE address = t.from_addr)
           OR EXISTS (SELECT 1 FROM sanctions_collect WHERE address = t.to_addr)
               AS direct_sanctions_risk,
           from_blacklisted OR to_blacklisted AS is_blacklisted
    FROM unique_transfers t
    JOIN blacklisted_at_block USING (tx_hash, log_index)
)
SELECT *, if(is_blacklisted, 'onchain_freeze', 'ofac_offchain') AS reason
FROM flagged
WHERE direct_sanctions_risk OR is_blacklisted
