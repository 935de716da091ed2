-- Every address in a link.
SELECT DISTINCT unnest([from_addr, to_addr]) AS address FROM transfer_links
