-- Whether a blacklist interval of the transfer's token holds a party in the transfer's block.
WITH hits AS (
    SELECT tx_hash, log_index, bool_or(subject = from_addr) AS sender,
           bool_or(subject = to_addr) AS receiver
    FROM (SELECT *, unnest([from_addr, to_addr]) AS party FROM unique_transfers)
    JOIN freeze_timeline f ON f.token = token_address AND subject = party
    WHERE is_blacklisted AND from_block <= block_number
      AND (to_block_excl IS NULL OR block_number < to_block_excl)
    GROUP BY ALL
)
SELECT tx_hash, log_index, block_number, token, from_addr, to_addr,
       coalesce(sender, false) AS from_blacklisted, coalesce(receiver, false) AS to_blacklisted
FROM unique_transfers
LEFT JOIN hits USING (tx_hash, log_index)
