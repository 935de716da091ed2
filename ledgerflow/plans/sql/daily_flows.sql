-- Distinct transactions and total amount per day, token and class.
SELECT date, chain, token, category, direction, count(DISTINCT tx_hash) AS tx_count,
       coalesce(sum(amount_norm), 0) AS total_amount
FROM classified_by_file
GROUP BY ALL
