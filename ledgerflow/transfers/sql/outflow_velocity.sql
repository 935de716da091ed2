-- Tokens per minute out of and into pools in the 5 and 30 minutes up to each transfer.
SELECT tx_hash, log_index, ts, token,
       coalesce(sum(amount_norm) FILTER (direction = 'DEX_OUT') OVER w5, 0) / 5 AS dex_out_5m,
       coalesce(sum(amount_norm) FILTER (direction = 'DEX_OUT') OVER w30, 0) / 30 AS dex_out_30m,
       coalesce(sum(amount_norm) FILTER (direction = 'DEX_IN') OVER w5, 0) / 5 AS dex_in_5m,
       coalesce(sum(amount_norm) FILTER (direction = 'DEX_IN') OVER w30, 0) / 30 AS dex_in_30m
FROM unique_transfers
WHERE is_stable
WINDOW w5 AS (PARTITION BY token ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING),
       w30 AS (PARTITION BY token ORDER BY epoch_us(ts) RANGE 1799999999 PRECEDING)
