-- Transfers of configured tokens in the standard columns, with the file that they came from.
SELECT ts, 'eth' AS chain, tx_hash, log_index, symbol AS token, t.token_address,
       lower(from_addr) AS from_addr, lower(to_addr) AS to_addr, amount_raw, decimals,
       CASE WHEN regexp_full_match(amount_raw, '-?[0-9]{1,78}')
            THEN amount_raw::DOUBLE / pow(10, decimals) END AS amount_norm,
       block_number, source_file
FROM raw_transfers r
JOIN token_configs t ON t.token_address = lower(r.token_address)
