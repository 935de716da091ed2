-- The answers that each aggregator gave per day while it was behind a proxy.
SELECT date, proxy, symbol, aggregator,
       coalesce(aggregator IN (SELECT f.aggregator FROM oracle_feeds f), false) AS is_listed,
       count(tx_hash) AS answers
FROM (SELECT *, timezone('UTC', block_timestamp_utc)::DATE AS date FROM oracle_prices_by_timeline
      UNION ALL BY NAME SELECT * EXCLUDE (is_listed) FROM feeds_as_of_day)
GROUP BY date, proxy, symbol, aggregator
