-- Listings and releases that don't follow from the event before.
WITH steps AS (
    SELECT *, lag(action) OVER w AS previous_action,
           CASE WHEN subject IS NOT NULL THEN lag(block_number) OVER w END AS previous_block
    FROM freeze_events
    WHERE action <> 'other'
    WINDOW w AS (PARTITION BY token, subject ORDER BY block_number, log_index, tx_hash)
)
SELECT token, subject, action, block_number, tx_hash, log_index,
       CASE WHEN subject IS NULL THEN 'no_subject'
            WHEN action = 'blacklist_off' AND previous_action IS NULL THEN 'off_without_on'
            WHEN action = previous_action THEN replace(action, 'blacklist', 'double')
       END AS anomaly_reason,
       previous_block
FROM steps
WHERE anomaly_reason IS NOT NULL
