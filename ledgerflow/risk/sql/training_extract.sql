-- One token's pool transfers in the twelve months before March 2024, and later.
SELECT * FROM risk_features
WHERE token = 'alder' AND category = 'DEX_SWAP'
  AND block_timestamp_utc >= TIMESTAMPTZ '2023-03-01 00:00:00Z'
