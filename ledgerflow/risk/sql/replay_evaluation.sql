-- Every threshold of each signal tried on every hour.
WITH readings AS (
    SELECT token, depeg_ahead, unnest(['deviation_bps', 'dex_out_share']) AS signal,
           unnest([deviation_bps, dex_out_share]) AS value
    FROM peg_hourly_signals
    WHERE depeg_ahead IS NOT NULL
), curve AS (
    SELECT token, signal, threshold, count(*) AS hours, count(*) FILTER (depeg_ahead) AS positives,
           count(*) FILTER (value >= threshold) AS warnings,
           count(*) FILTER (value >= threshold AND depeg_ahead) AS hits,
           count(*) FILTER (value = threshold AND depeg_ahead) AS new_hits,
           100 * (warnings - hits) <= hours - positives AS allowed
    FROM (SELECT DISTINCT token, signal, value AS threshold FROM readings)
    JOIN readings USING (token, signal)
    GROUP BY token, signal, threshold
)
SELECT token, signal, hours, positives,
       CASE WHEN positives NOT IN (0, hours)
            THEN sum(hits / warnings * new_hits / positives) END AS pr_auc,
       CASE WHEN positives NOT IN (0, hours)
            THEN coalesce(max(hits) FILTER (allowed), 0) / positives END AS recall_at_1pct_fpr,
       CASE WHEN positives NOT IN (0, hours)
            THEN min(threshold) FILTER (allowed) END AS alert_threshold
FROM curve
GROUP BY token, signal, hours, positives
