-- Every address that was ever listed.
SELECT address, 'OFAC' AS source, min(m.collected_at) AS first_seen_ts,
       max(m.collected_at) AS last_seen_ts, NULL::VARCHAR AS program,
       (SELECT max(l.collected_at) FROM sanction_lines l) AS collected_at
FROM sanction_mentions m
GROUP BY address
