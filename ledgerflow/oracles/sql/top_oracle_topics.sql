-- The fifty most frequent first topics of the oracle contracts in March 2023.
SELECT row_number() OVER (ORDER BY count(*) DESC, topic0 NULLS FIRST) AS place, topic0, event_kind,
       count(*) AS log_count
FROM oracle_logs_all_topics
LEFT JOIN event_topics USING (topic0)
WHERE timezone('UTC', block_timestamp_utc)::DATE BETWEEN '2023-03-01' AND '2023-03-31'
GROUP BY topic0, event_kind
QUALIFY place <= 50
