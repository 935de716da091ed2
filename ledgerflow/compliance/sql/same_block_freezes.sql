-- Transfers and freeze events of one block that share an address.
SELECT t.tx_hash, t.log_index, f.tx_hash AS freeze_tx_hash, f.log_index AS freeze_log_index,
       block_number, t.token, amount_norm, subject, action,
       CASE WHEN subject = from_addr AND subject = to_addr THEN 'both'
            WHEN subject = from_addr THEN 'from' ELSE 'to' END AS side,
       t.log_index < f.log_index AS before_event
FROM unique_transfers t
JOIN freeze_events f USING (block_number)
WHERE subject IN (from_addr, to_addr)
