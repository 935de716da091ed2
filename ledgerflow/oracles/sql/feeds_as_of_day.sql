-- The aggregator behind each proxy at each midnight.
WITH days AS (
    SELECT date,
           (SELECT block_number FROM block_dimension
            WHERE timezone('UTC', block_timestamp_utc) <= date
            ORDER BY block_timestamp_utc DESC, block_number DESC LIMIT 1) AS as_of_block,
           unnest((SELECT list(DISTINCT proxy) FROM proxy_timeline)) AS proxy
    FROM (SELECT DISTINCT block_date AS date FROM block_dimension)
)
SELECT date, d.proxy, (SELECT min(symbol) FROM oracle_feeds f WHERE f.proxy = d.proxy) AS symbol,
       as_of_block, aggregator,
       EXISTS (SELECT 1 FROM oracle_feeds f WHERE f.aggregator = t.aggregator) AS is_listed
FROM days d
LEFT JOIN proxy_timeline t
  ON t.proxy = d.proxy AND from_block <= as_of_block AND as_of_block < to_block_excl
