-- The true numbers of transactions and addresses that the sketches estimate.
SELECT grain, date_trunc(grain, date)::DATE AS period_start, token, count(*) AS row_count,
       count(DISTINCT tx_hash) AS transactions,
       len(list_distinct(list(from_addr) || list(to_addr))) AS addresses
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM classified_by_file)
GROUP BY 1, 2, 3
