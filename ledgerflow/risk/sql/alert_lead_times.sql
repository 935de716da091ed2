-- The outflow alerts in the two days before each episode.
SELECT e.token, start_ts, count(hour_ts) AS alert_hours, min(hour_ts) AS first_alert_ts,
       (epoch_us(start_ts) - epoch_us(min(hour_ts))) / 60e6 AS lead_minutes
FROM depeg_episodes e
LEFT JOIN peg_hourly_signals s ON s.token = e.token AND dex_out_share >= 0.2
 AND hour_ts >= start_ts - INTERVAL 48 HOUR AND hour_ts < start_ts
GROUP BY e.token, start_ts
