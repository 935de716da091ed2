-- Stable tokens leaving pools per five minutes.
SELECT token, time_bucket(INTERVAL 5 MINUTE, ts, 'UTC') AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS transfers,
       coalesce(sum(amount_norm), 0) AS outflow, outflow / 5 AS outflow_per_minute
FROM unique_transfers
WHERE is_stable AND direction = 'DEX_OUT'
GROUP BY token, window_start
