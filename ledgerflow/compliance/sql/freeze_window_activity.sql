-- A blacklisted address's transfers in the day before and after its listing.
WITH parties AS (
    SELECT *, unnest(list_distinct([from_addr, to_addr])) AS party FROM unique_transfers
), near AS (
    SELECT f.token, subject, block_timestamp_utc, f.tx_hash, f.log_index, amount_norm,
           ts <= block_timestamp_utc AS earlier, subject = from_addr AS sends,
           subject = to_addr AS receives
    FROM freeze_events f
    LEFT JOIN parties ON token_address = f.token AND party = subject
     AND ts > block_timestamp_utc - INTERVAL 24 HOUR
     AND ts <= block_timestamp_utc + INTERVAL 24 HOUR
    WHERE action = 'blacklist_on' AND subject IS NOT NULL
)
SELECT token, subject, block_timestamp_utc, tx_hash, log_index,
       count(*) FILTER (earlier) AS transfers_before,
       count(*) FILTER (NOT earlier) AS transfers_after,
       coalesce(sum(amount_norm) FILTER (sends AND earlier), 0) AS sent_before,
       coalesce(sum(amount_norm) FILTER (sends AND NOT earlier), 0) AS sent_after,
       coalesce(sum(amount_norm) FILTER (receives AND earlier), 0) AS received_before,
       coalesce(sum(amount_norm) FILTER (receives AND NOT earlier), 0) AS received_after
FROM near
GROUP BY ALL
