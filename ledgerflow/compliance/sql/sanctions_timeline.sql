-- Sightings grouped by the first later download that lacks the address.
WITH grid AS (
    SELECT list_name, address, collected_at, m.address IS NOT NULL AS listed
    FROM (SELECT DISTINCT list_name, address FROM sanction_mentions)
    JOIN (SELECT DISTINCT list_name, collected_at FROM sanction_lines) USING (list_name)
    LEFT JOIN sanction_mentions m USING (list_name, address, collected_at)
), ended AS (
    SELECT *, min(collected_at) FILTER (NOT listed) OVER (
                  PARTITION BY list_name, address ORDER BY collected_at DESC) AS effective_to
    FROM grid
)
SELECT list_name, address, min(collected_at) AS effective_from, effective_to, count(*) AS downloads
FROM ended
WHERE listed
GROUP BY ALL
