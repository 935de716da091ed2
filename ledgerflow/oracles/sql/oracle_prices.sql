-- Word 0 of each oracle log as a price; the decimal point is written into the digits.
WITH answers AS (
    SELECT lower(feed_address) AS aggregator, block_number, block_timestamp_utc, tx_hash, log_index,
           topic0, ints[1] AS answer_raw_str, uints[2] AS updated_at_raw_str, symbol, decimals,
           try_cast(ints[1] AS DECIMAL(38, 0)) AS answer_raw,
           lpad(abs(answer_raw)::VARCHAR, 39, '0') AS digits, 39 - coalesce(decimals, 8) AS point
    FROM oracle_logs_all_topics
    JOIN leading_words USING (tx_hash, log_index)
    LEFT JOIN oracle_feeds f ON f.aggregator = lower(feed_address)
    WHERE octet_length(data_bytes) >= 32
)
SELECT * EXCLUDE (digits, point),
       try_cast(if(answer_raw < 0, '-', '') || digits[:point] || '.' || digits[point + 1:]
                AS DECIMAL(38, 9)) AS price_scaled
FROM answers
