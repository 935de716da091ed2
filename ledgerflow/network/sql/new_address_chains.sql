-- Parents followed step by step from every root.
WITH RECURSIVE debuts AS (
    SELECT address, ts AS first_seen_ts, nullif(from_addr, address) AS funder
    FROM (SELECT *, unnest([from_addr, to_addr]) AS address FROM transfer_links)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number, log_index, tx_hash) = 1
), parents AS (
    SELECT d.address, d.first_seen_ts, f.address AS parent
    FROM debuts d
    LEFT JOIN debuts f
      ON f.address = d.funder AND d.first_seen_ts <= f.first_seen_ts + INTERVAL 24 HOUR
), trees AS (
    SELECT *, address AS root, 0::BIGINT AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.*, root, depth + 1 FROM parents p JOIN trees t ON t.address = p.parent
)
SELECT *, count(*) OVER (PARTITION BY root) AS tree_size FROM trees
