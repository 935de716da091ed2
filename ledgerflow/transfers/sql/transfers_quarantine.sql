-- Raw transfers of tokens that are not configured.
SELECT ts, tx_hash, log_index, token_address, from_addr, to_addr, amount_raw, block_number,
       source_file, 'unknown_token' AS reason
FROM raw_transfers
WHERE lower(token_address) NOT IN (SELECT t.token_address FROM token_configs t)
