-- Off-peg prices of a stable token, split at pauses of more than six hours.
WITH off_peg AS (
    SELECT t.symbol AS token, block_timestamp_utc AS ts, price_scaled AS price,
           try((abs(price - 1) * 10000)::DECIMAL(38, 9)) AS deviation,
           ts > lag(ts) OVER (PARTITION BY t.symbol ORDER BY ts) + INTERVAL 6 HOUR AS after_pause
    FROM oracle_prices p
    JOIN token_configs t ON t.feed_symbol = p.symbol AND is_stable
    WHERE price_scaled > 0 AND (price_scaled <= 0.995 OR price_scaled >= 1.005)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY token ORDER BY ts) AS episode
    FROM off_peg
)
SELECT token, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ticks, min(price) AS min_price,
       max(price) AS max_price,
       CASE WHEN count(deviation) = count(*) THEN max(deviation) END AS peak_deviation_bps
FROM numbered
GROUP BY token, episode
