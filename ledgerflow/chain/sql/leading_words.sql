-- The first five decoded words of each log, as lists that count from 1.
SELECT tx_hash, log_index, list(uint_value ORDER BY slot) AS uints,
       list(int_value ORDER BY slot) AS ints, list(address_value ORDER BY slot) AS addresses
FROM log_words_decode
WHERE slot < 5
GROUP BY ALL
