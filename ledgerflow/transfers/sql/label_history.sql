-- Runs of equal types per address.
WITH dated AS (
    SELECT lower(address) AS address, updated_at, min(coalesce(type, label)) AS address_type
    FROM address_labels
    WHERE address IS NOT NULL AND updated_at IS NOT NULL AND coalesce(type, label) IS NOT NULL
    GROUP BY 1, 2
), changes AS (
    SELECT * FROM dated
    QUALIFY lag(address_type) OVER (PARTITION BY address ORDER BY updated_at)
            IS DISTINCT FROM address_type
)
SELECT address, address_type, updated_at AS effective_from,
       lead(updated_at) OVER (PARTITION BY address ORDER BY updated_at) AS effective_to
FROM changes
