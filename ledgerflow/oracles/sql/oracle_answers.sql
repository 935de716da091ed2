-- The answer of every price event, taken from where its layout puts it.
WITH events AS (
    SELECT l.*, event_kind = 'answer_indexed' AS indexed, ints, uints, lower(topics[2]) AS topic,
           topic >= '0x8' AS negative,
           if(negative, translate(topic[3:], '0123456789abcdef', 'fedcba9876543210'), topic[3:])
               AS magnitude
    FROM unique_logs l
    LEFT JOIN leading_words USING (tx_hash, log_index)
    WHERE event_kind IN ('answer_updated', 'new_transmission') AND ints IS NOT NULL
       OR event_kind = 'answer_indexed' AND regexp_full_match(topics[2], '0x[0-9a-fA-F]{64}')
), converted AS (
    SELECT *, CASE WHEN indexed AND magnitude < repeat('0', 32) || '8'
                   THEN unhex(magnitude[33:])::BIT::HUGEINT END AS topic_number
    FROM events
)
SELECT contract, event_kind, block_number, own_ts AS block_timestamp_utc, tx_hash, log_index,
       try_cast(if(indexed, if(negative, -1 - topic_number, topic_number)::VARCHAR, ints[1])
                AS DECIMAL(38, 0)) AS answer_raw,
       try_cast(uints[if(indexed, 1, 2)] AS DECIMAL(38, 0)) AS updated_at_raw
FROM converted
