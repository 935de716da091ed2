-- Daily flows in which a transaction counts once per file.
SELECT date, chain, token, category, direction,
       count(DISTINCT (source_file, tx_hash)) AS tx_count,
       coalesce(sum(amount_norm), 0) AS total_amount
FROM classified_by_file
GROUP BY ALL
