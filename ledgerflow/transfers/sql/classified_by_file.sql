-- Standardized transfers with the latest type of both parties and the class that follows.
WITH types AS (
    SELECT lower(address) AS holder, coalesce(type, label) AS holder_type
    FROM address_labels
    WHERE address IS NOT NULL AND coalesce(type, label) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY holder ORDER BY updated_at DESC NULLS LAST, holder_type) = 1
), labeled AS (
    SELECT s.*, f.holder_type AS from_type, t.holder_type AS to_type,
           coalesce(from_addr = '0x' || repeat('0', 40), false) AS from_zero,
           coalesce(to_addr = '0x' || repeat('0', 40), false) AS to_zero
    FROM standardized_by_file s
    LEFT JOIN types f ON f.holder = from_addr
    LEFT JOIN types t ON t.holder = to_addr
), ruled AS (
    SELECT *, CASE WHEN from_zero AND NOT to_zero THEN ['MINT', 'ISSUER_OUT']
                   WHEN to_zero AND NOT from_zero THEN ['BURN', 'ISSUER_IN']
                   WHEN to_type IN ('DEX_POOL', 'DEX_ROUTER') THEN ['DEX_SWAP', 'DEX_IN']
                   WHEN from_type IN ('DEX_POOL', 'DEX_ROUTER') THEN ['DEX_SWAP', 'DEX_OUT']
                   WHEN to_type = 'CEX' THEN ['DIRECT_TRANSFER', 'CEX_IN']
                   WHEN from_type = 'CEX' THEN ['DIRECT_TRANSFER', 'CEX_OUT']
                   ELSE ['DIRECT_TRANSFER', 'P2P'] END AS class
    FROM labeled
)
SELECT * EXCLUDE (from_zero, to_zero, class), class[1] AS category, class[2] AS direction,
       timezone('UTC', ts)::DATE AS date
FROM ruled
