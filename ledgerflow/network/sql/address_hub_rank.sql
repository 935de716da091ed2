-- Twenty iterations of PageRank.
WITH RECURSIVE edges AS (
    SELECT DISTINCT from_addr, to_addr FROM transfer_links
), nodes AS (
    SELECT address, (SELECT count(*) FROM edges WHERE to_addr = address) AS in_degree,
           (SELECT count(*) FROM edges WHERE from_addr = address) AS out_degree,
           count(*) OVER () AS n
    FROM linked_addresses
), ranks AS (
    SELECT 0 AS step, *, 1 / n AS hub_rank FROM nodes
    UNION ALL
    SELECT step + 1, address, in_degree, out_degree, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(out_degree = 0, hub_rank, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT to_addr, sum(hub_rank / out_degree) AS received
               FROM edges JOIN ranks ON address = from_addr GROUP BY to_addr) ON to_addr = address
    WHERE step < 20
)
SELECT address, in_degree, out_degree, hub_rank FROM ranks WHERE step = 20
