-- The extent of each token's transfers in the days of the March 2023 depeg.
SELECT token, count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts,
       min(block_number) AS min_block, max(block_number) AS max_block
FROM classified_by_file
WHERE date BETWEEN '2023-03-10' AND '2023-03-14'
GROUP BY token
