-- Daily risk scores per token in March 2023.
SELECT s.token, date, count(*) AS transfers, avg(prs_score) AS mean_prs_score,
       max(prs_score) AS max_prs_score, avg(crs_score) AS mean_crs_score,
       max(crs_score) AS max_crs_score
FROM risk_scores s
JOIN unique_transfers USING (tx_hash, log_index)
WHERE date BETWEEN '2023-03-01' AND '2023-03-31'
GROUP BY ALL
