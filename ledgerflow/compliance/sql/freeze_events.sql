-- Freeze logs of the tokens that have a blacklist.
SELECT contract AS token, topics[1] AS event_sig,
       coalesce(lower('0x' || topics[2][27:]), addresses[1]) AS subject,
       CASE WHEN policy_action IN ('blacklist_on', 'blacklist_off') THEN policy_action
            ELSE 'other' END AS action,
       policy_action, block_number, block_ts AS block_timestamp_utc, tx_hash, log_index
FROM unique_logs
LEFT JOIN leading_words USING (tx_hash, log_index)
WHERE event_kind = 'freeze' AND block_ts IS NOT NULL
  AND contract IN (SELECT token_address FROM token_configs WHERE can_freeze)
