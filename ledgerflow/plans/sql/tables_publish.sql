-- Rows and amounts per day in each published table.
WITH stored AS (
    SELECT 'std_token_transfers' AS table_name, date, amount_norm FROM classified_by_file
    UNION ALL SELECT 'classified_transfers', date, amount_norm FROM classified_by_file
    UNION ALL SELECT 'daily_flows', date, total_amount FROM daily_flows
)
SELECT table_name, date, count(*) AS row_count, coalesce(sum(amount_norm), 0) AS total_amount
FROM stored
GROUP BY ALL
