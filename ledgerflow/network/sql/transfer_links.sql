-- Transfers between two different holders.
SELECT * FROM unique_transfers
WHERE from_addr <> to_addr AND '0x' || repeat('0', 40) NOT IN (from_addr, to_addr)
