-- Each approval against the one that it replaces.
WITH approvals AS (
    SELECT symbol AS token, lower('0x' || topics[2][27:]) AS owner,
           lower('0x' || topics[3][27:]) AS spender, block_number, tx_hash, log_index,
           uints[1] AS allowance
    FROM unique_logs
    JOIN leading_words USING (tx_hash, log_index)
    JOIN token_configs ON token_address = contract
    WHERE event_kind = 'approval' AND topics[2] IS NOT NULL AND topics[3] IS NOT NULL
), paired AS (
    SELECT *, lag(allowance) OVER (PARTITION BY token, owner, spender
                                   ORDER BY block_number, log_index, tx_hash) AS previous_allowance,
           allowance = '115792089237316195423570985008687907853'
                       || '269984665640564039457584007913129639935' AS is_unlimited
    FROM approvals
)
SELECT *, (is_unlimited AND previous_allowance IS DISTINCT FROM allowance)
          OR coalesce(previous_allowance <> '0'
                      AND allowance::BIGNUM >= (previous_allowance || '0')::BIGNUM, false)
          AS is_jump
FROM paired
