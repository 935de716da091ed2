-- Rows and undecoded rows per day and source.
WITH marks (source, ts, is_null) AS (
    SELECT 'oracle', block_timestamp_utc, price_scaled IS NULL FROM oracle_prices
    UNION ALL SELECT 'pool', block_timestamp_utc, price_token1_per_token0 IS NULL FROM swaps_decode
    UNION ALL SELECT 'freeze', block_timestamp_utc, subject IS NULL FROM freeze_events
), dated AS (
    SELECT *, timezone('UTC', ts)::DATE AS date FROM marks
), grid AS (
    SELECT date, unnest(['oracle', 'pool', 'freeze']) AS source
    FROM (SELECT date FROM dated UNION SELECT block_date FROM block_dimension)
)
SELECT date, source, count(ts) AS row_count, count(*) FILTER (is_null) AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM grid
LEFT JOIN dated USING (date, source)
GROUP BY date, source
