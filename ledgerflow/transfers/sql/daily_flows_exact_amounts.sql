-- Daily totals, summed as unbounded integers of 10^-18 tokens.
WITH amounts AS (
    SELECT *, CASE WHEN amount_norm IS NOT NULL
                   THEN (amount_raw || repeat('0', 18 - decimals))::BIGNUM END AS units,
           length(ltrim(units::VARCHAR, '-')) <= 38 AS fits
    FROM classified_by_file
), totals AS (
    SELECT date, chain, token, category, direction, count(*) FILTER (fits) AS summed_rows,
           count(*) FILTER (fits IS NULL) AS unreadable_rows,
           count(*) FILTER (NOT fits) AS oversized_rows,
           coalesce((sum(units) FILTER (fits))::VARCHAR, '0') AS total
    FROM amounts
    GROUP BY ALL
)
SELECT * EXCLUDE (total),
       try_cast(if(total LIKE '-%', '-', '') || lpad(ltrim(total, '-'), 60, '0')[:42] || '.'
                || lpad(ltrim(total, '-'), 60, '0')[43:] AS DECIMAL(38, 18)) AS total_amount
FROM totals
