-- Amounts tagged against the dust cutoff and the token's exact 99th percentile.
WITH thresholds AS (
    SELECT token, list_sort(list(amount_norm))[(99 * count(*) + 99) // 100] AS threshold
    FROM unique_transfers
    WHERE amount_norm IS NOT NULL
    GROUP BY token
), tagged AS (
    SELECT *, CASE WHEN amount_norm IS NULL THEN 'no_amount' WHEN amount_norm < 0 THEN 'negative'
                   WHEN amount_norm < 0.01 THEN 'dust'
                   WHEN amount_norm > threshold THEN 'outlier' END AS anomaly_reason
    FROM unique_transfers
    LEFT JOIN thresholds USING (token)
)
SELECT tx_hash, log_index, token, amount_norm,
       CASE '0x' || repeat('0', 40) WHEN from_addr THEN 'MINT' WHEN to_addr THEN 'BURN'
            ELSE category END AS category2,
       anomaly_reason IS NOT NULL AS is_anomalous, anomaly_reason
FROM tagged
