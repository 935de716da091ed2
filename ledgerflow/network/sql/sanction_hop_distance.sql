-- The nearest sanctioned address within three links.
WITH RECURSIVE edges (here, there) AS (
    SELECT from_addr, to_addr FROM transfer_links
    UNION SELECT to_addr, from_addr FROM transfer_links
), reach AS (
    SELECT address, 0::BIGINT AS hops, address AS origin FROM sanctions_collect
    UNION ALL
    SELECT there, hops + 1, min(origin) FROM reach JOIN edges ON here = address
    WHERE hops < 3
    GROUP BY there, hops
)
SELECT address, min(hops) AS hops, first(origin ORDER BY hops) AS nearest_sanctioned
FROM linked_addresses
LEFT JOIN reach USING (address)
GROUP BY address
