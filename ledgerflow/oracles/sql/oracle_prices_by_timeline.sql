-- The answers of whichever aggregator a proxy pointed to.
WITH feeds AS (
    SELECT proxy, symbol, 39 - coalesce(decimals, 8) AS point
    FROM oracle_feeds
    QUALIFY row_number() OVER (PARTITION BY proxy ORDER BY symbol) = 1
), answers AS (
    SELECT *, lpad(abs(answer_raw)::VARCHAR, 39, '0') AS digits FROM oracle_answers
)
SELECT proxy, symbol, aggregator, event_kind, block_number, block_timestamp_utc, tx_hash,
       log_index, answer_raw, updated_at_raw,
       try_cast(if(answer_raw < 0, '-', '') || digits[:point] || '.' || digits[point + 1:]
                AS DECIMAL(38, 9)) AS price_scaled
FROM answers
JOIN proxy_timeline
  ON aggregator = contract AND from_block <= block_number AND block_number < to_block_excl
JOIN feeds USING (proxy)
