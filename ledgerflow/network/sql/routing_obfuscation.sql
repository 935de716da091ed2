-- Relays and returns, from all pairs of a transaction's legs.
WITH steps AS (
    SELECT tx_hash, log_index, token, to_type,
           nullif(from_addr, '0x' || repeat('0', 40)) AS sender,
           nullif(to_addr, '0x' || repeat('0', 40)) AS receiver,
           log_index = min(log_index) OVER (PARTITION BY tx_hash) AS is_first
    FROM unique_transfers
), sizes AS (
    SELECT tx_hash, count(*) AS legs, count(DISTINCT token) AS tokens,
           len(list_distinct(list(sender) || list(receiver))) AS addresses
    FROM steps
    GROUP BY tx_hash
), pairs AS (
    SELECT a.tx_hash, count(DISTINCT a.receiver) FILTER (a.receiver = b.sender) AS relays,
           count(DISTINCT a.receiver) FILTER (a.receiver = b.sender AND a.to_type IS NULL)
               AS unlabeled_relays,
           coalesce(bool_or(a.is_first AND a.sender = b.receiver), false) AS is_round_trip
    FROM steps a
    JOIN steps b ON a.tx_hash = b.tx_hash AND a.log_index < b.log_index
    GROUP BY a.tx_hash
)
SELECT * FROM sizes JOIN pairs USING (tx_hash)
