-- One minus the percent rank of each swap's liquidity within its pool and day.
SELECT pool, block_number, block_timestamp_utc, tx_hash, log_index, liquidity,
       1 - percent_rank() OVER (PARTITION BY pool, timezone('UTC', block_timestamp_utc)::DATE
                                ORDER BY liquidity) AS liquidity_risk_score
FROM swaps_decode
WHERE liquidity IS NOT NULL
