-- The flows of the first twenty files against the accumulated totals.
WITH recomputed AS (
    SELECT date, chain, token, category, direction, count(DISTINCT tx_hash) AS tx_count_calc,
           coalesce(sum(amount_norm), 0) AS total_amount_calc
    FROM classified_by_file
    WHERE source_file IN (SELECT DISTINCT source_file FROM raw_transfers ORDER BY 1 LIMIT 20)
    GROUP BY ALL
), totals AS (
    SELECT *, 1e-6 + 1e-9 * abs(total_amount) AS margin FROM daily_flows_incremental
)
SELECT date, chain, token, category, direction, tx_count_calc, tx_count AS tx_count_agg,
       total_amount_calc, total_amount AS total_amount_agg, tx_count IS NULL AS missing,
       tx_count_calc <> tx_count OR abs(total_amount_calc - total_amount) > margin AS differs,
       tx_count_calc > tx_count OR total_amount_calc - total_amount > margin AS violation
FROM recomputed
LEFT JOIN totals USING (date, chain, token, category, direction)
