-- The most trusted source at every interval end, with unchanged stretches merged.
WITH intervals (address, priority, starts, ends) AS (
    SELECT subject, 1, from_ts, to_ts_excl FROM freeze_timeline
    WHERE is_blacklisted AND subject IS NOT NULL
    UNION ALL SELECT address, 2, effective_from, effective_to FROM sanctions_timeline
    UNION ALL SELECT address, 3, effective_from, effective_to FROM label_history
    WHERE address_type = 'MALICIOUS'
), verdicts AS (
    SELECT p.address, ts,
           ['onchain_freeze', 'ofac_offchain', 'community_label'][min(priority)] AS risk_source
    FROM (SELECT DISTINCT address, unnest([starts, ends]) AS ts FROM intervals) p
    LEFT JOIN intervals i ON i.address = p.address AND starts <= ts AND (ends IS NULL OR ts < ends)
    WHERE ts IS NOT NULL
    GROUP BY p.address, ts
), changes AS (
    SELECT * FROM verdicts
    QUALIFY lag(risk_source) OVER (PARTITION BY address ORDER BY ts) IS DISTINCT FROM risk_source
)
SELECT address, risk_source, ts AS effective_from,
       lead(ts) OVER (PARTITION BY address ORDER BY ts) AS effective_to
FROM changes
QUALIFY risk_source IS NOT NULL
