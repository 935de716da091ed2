-- March 2023 as one gapless series per stable token.
WITH grid AS (
    SELECT symbol AS token, DATE '2023-03-01' + unnest(range(31))::INTEGER AS date
    FROM token_configs
    WHERE is_stable
)
SELECT token, date,
       coalesce(sum(total_amount) FILTER (direction = 'P2P'), 0) AS p2p,
       coalesce(sum(total_amount) FILTER (direction = 'DEX_IN'), 0) AS dex_in,
       coalesce(sum(total_amount) FILTER (direction = 'DEX_OUT'), 0) AS dex_out,
       coalesce(sum(total_amount) FILTER (direction = 'CEX_IN'), 0) AS cex_in,
       coalesce(sum(total_amount) FILTER (direction = 'CEX_OUT'), 0) AS cex_out,
       coalesce(sum(total_amount) FILTER (direction = 'ISSUER_IN'), 0) AS issuer_in,
       coalesce(sum(total_amount) FILTER (direction = 'ISSUER_OUT'), 0) AS issuer_out,
       coalesce(sum(total_amount), 0) AS total_amount
FROM grid
LEFT JOIN daily_flows USING (token, date)
GROUP BY token, date
