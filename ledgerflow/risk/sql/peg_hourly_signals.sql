-- Each hour of a stable token against all of its ticks and transfers.
WITH ticks AS (
    SELECT t.symbol AS token, block_timestamp_utc AS ts, block_number, log_index, tx_hash,
           coalesce(try(abs(price_scaled - 1) * 10000)::VARCHAR::DOUBLE,
                    price_scaled::DOUBLE * 10000) AS deviation
    FROM oracle_prices p
    JOIN token_configs t ON t.feed_symbol = p.symbol AND is_stable
    WHERE price_scaled > 0
), grid AS (
    SELECT token, max(ts) AS last_ts,
           to_timestamp(3600 * unnest(generate_series(ceil(epoch(min(ts)) / 3600)::BIGINT,
                                                      floor(epoch(max(ts)) / 3600)::BIGINT)))
               AS hour_ts
    FROM ticks
    GROUP BY token
), priced AS (
    SELECT token, hour_ts,
           arg_max(deviation, (ts, block_number, log_index, tx_hash)) FILTER (ts <= hour_ts)
               AS deviation_bps,
           CASE WHEN hour_ts + INTERVAL 24 HOUR <= last_ts
                THEN bool_or(deviation >= 50 AND epoch_us(ts) - epoch_us(hour_ts)
                                                 BETWEEN 1 AND 86400000000) END AS depeg_ahead
    FROM grid
    JOIN ticks USING (token)
    GROUP BY token, hour_ts, last_ts
)
SELECT p.token, hour_ts, deviation_bps, count(ts) AS transfers_24h,
       coalesce(avg((direction = 'DEX_OUT')::DOUBLE), 0) AS dex_out_share, depeg_ahead
FROM priced p
LEFT JOIN unique_transfers t
  ON t.token = p.token AND ts > hour_ts - INTERVAL 24 HOUR AND ts <= hour_ts
GROUP BY ALL
