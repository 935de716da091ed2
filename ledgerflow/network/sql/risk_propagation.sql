-- Five iterations of averaging the senders' exposure by amount.
WITH RECURSIVE paid AS (
    SELECT from_addr, to_addr, amount_norm FROM transfer_links WHERE is_stable AND amount_norm > 0
), sources AS (
    SELECT address FROM sanctions_collect
    UNION SELECT subject FROM freeze_snapshot WHERE is_blacklisted AND subject IS NOT NULL
), states AS (
    SELECT 0 AS step, address, s.address IS NOT NULL AS is_source, is_source::DOUBLE AS exposure
    FROM (SELECT DISTINCT unnest([from_addr, to_addr]) AS address FROM paid)
    LEFT JOIN sources s USING (address)
    UNION ALL
    SELECT step + 1, address, is_source, if(is_source, 1, coalesce(inherited, 0))
    FROM states
    LEFT JOIN (SELECT to_addr, sum(exposure * amount_norm) / sum(amount_norm) AS inherited
               FROM paid JOIN states ON address = from_addr GROUP BY to_addr) ON to_addr = address
    WHERE step < 5
)
SELECT address, is_source, exposure FROM states WHERE step = 5
