-- The hundred unlabeled addresses that send and receive most often.
WITH sides AS (
    SELECT from_addr AS address, true AS sends FROM unique_transfers WHERE from_type IS NULL
    UNION ALL SELECT to_addr, false FROM unique_transfers WHERE to_type IS NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, address) AS place, address,
       count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received
FROM sides
WHERE address <> '0x' || repeat('0', 40)
GROUP BY address
QUALIFY place <= 100
