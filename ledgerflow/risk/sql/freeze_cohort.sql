-- The addresses that the freeze model scores on 2023-03-01, and whether they were then frozen.
WITH listed AS (
    SELECT subject AS address, min(block_timestamp_utc) AS since
    FROM freeze_events
    WHERE action = 'blacklist_on'
    GROUP BY subject
)
SELECT DISTINCT address, coalesce(since < '2023-03-29 00:00:00Z', false) AS frozen
FROM (SELECT unnest([from_addr, to_addr]) AS address, ts FROM transfer_links)
LEFT JOIN listed USING (address)
WHERE ts < '2023-03-01 00:00:00Z' AND (since IS NULL OR since >= '2023-03-01 00:00:00Z')
