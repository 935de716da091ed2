-- One token's depeg days as the full build has them; a build of these days alone must agree.
WITH transfers AS (
    SELECT date, count(*) AS n, sum(amount_norm) AS amount
    FROM classified_by_file
    WHERE token = 'alder'
    GROUP BY date
), features AS (
    SELECT *, timezone('UTC', block_timestamp_utc)::DATE AS date
    FROM risk_features
    WHERE token = 'alder'
)
SELECT date, coalesce(n, 0) AS std_rows, coalesce(n, 0) AS classified_rows,
       coalesce(amount, 0) AS flow_amount, count(tx_hash) AS feature_rows,
       count(*) FILTER (direct_sanctions_risk) AS sanctions_rows,
       count(*) FILTER (freeze_event_risk) AS freeze_rows,
       count(oracle_deviation_bps) AS priced_rows, max(oracle_deviation_bps) AS max_deviation_bps,
       0::BIGINT AS differing_rows
FROM (SELECT DATE '2023-03-10' + unnest(range(5))::INTEGER AS date)
LEFT JOIN transfers USING (date)
LEFT JOIN features USING (date)
GROUP BY date, n, amount
