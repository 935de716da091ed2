-- Shares of transfers with labeled parties.
SELECT count(*) AS row_count, avg((from_type IS NOT NULL)::DOUBLE) AS from_coverage,
       avg((to_type IS NOT NULL)::DOUBLE) AS to_coverage,
       avg((from_type IS NOT NULL OR to_type IS NOT NULL)::DOUBLE) AS label_coverage
FROM transfers_label
