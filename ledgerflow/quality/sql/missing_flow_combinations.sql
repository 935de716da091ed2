-- Expected combinations without a flow.
WITH expected AS (
    SELECT *, unnest(['CEX_IN', 'CEX_OUT', 'DEX_IN', 'DEX_OUT', 'P2P', 'ISSUER_IN', 'ISSUER_OUT'])
                  AS direction
    FROM (SELECT *, unnest(['DIRECT_TRANSFER', 'DEX_SWAP', 'DEFI_OTHER', 'MINT', 'BURN'])
                        AS category
          FROM (SELECT unnest((SELECT list(DISTINCT date) FROM daily_flows)) AS date,
                       symbol AS token
                FROM token_configs
                WHERE is_stable))
)
SELECT * FROM expected
EXCEPT
SELECT date, token, category, direction FROM daily_flows
