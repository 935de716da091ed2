-- The alerts of each warning policy, found one after the other, and the episodes that they catch.
WITH RECURSIVE policies AS (
    SELECT row_number() OVER (ORDER BY threshold_pct, hold_hours, cooldown_hours) AS policy, *
    FROM unnest([15, 20, 25, 30]::BIGINT[]) a(threshold_pct),
         unnest([1, 3, 6]::BIGINT[]) b(hold_hours), unnest([6, 24]::BIGINT[]) c(cooldown_hours)
), qualifying AS (
    SELECT policy, cooldown_hours, token, epoch_us(hour_ts) AS at_us
    FROM peg_hourly_signals, policies
    QUALIFY hold_hours = count(*) FILTER (dex_out_share >= threshold_pct / 100) OVER (
        PARTITION BY policy, token ORDER BY hour_ts ROWS hold_hours - 1 PRECEDING)
), raised AS (
    SELECT policy, token, min(at_us) AS at_us FROM qualifying GROUP BY policy, token
    UNION ALL
    SELECT policy, token, min(q.at_us)
    FROM raised r
    JOIN qualifying q USING (policy, token)
    WHERE q.at_us >= r.at_us + cooldown_hours * 3600000000
    GROUP BY policy, token
), catches AS (
    SELECT r.*, start_ts, (epoch_us(start_ts) - at_us) / 60e6 AS lead
    FROM raised r
    LEFT JOIN depeg_episodes e
        ON e.token = r.token AND epoch_us(start_ts) - at_us BETWEEN 1 AND 48 * 3600000000
), alerting AS (
    SELECT policy, count(DISTINCT (token, at_us)) AS n, count(*) - count(start_ts) AS in_vain
    FROM catches
    GROUP BY policy
), catching AS (
    SELECT policy, count(lead) AS caught, avg(lead) AS mean_lead_minutes
    FROM (SELECT policy, max(lead) AS lead FROM catches GROUP BY policy, token, start_ts)
    GROUP BY policy
)
SELECT threshold_pct, hold_hours, cooldown_hours, coalesce(n, 0) AS alerts,
       coalesce(in_vain, 0) AS false_alerts, coalesce(caught, 0) AS caught_episodes,
       (SELECT count(*) FROM depeg_episodes) - caught_episodes AS missed_episodes,
       mean_lead_minutes,
       row_number() OVER (ORDER BY caught_episodes DESC, false_alerts, policy) AS place
FROM policies
LEFT JOIN alerting USING (policy)
LEFT JOIN catching USING (policy)
