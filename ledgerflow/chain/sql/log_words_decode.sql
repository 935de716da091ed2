-- Every word of every log, converted bit by bit in unbounded integers.
WITH payloads AS (
    SELECT tx_hash, log_index, lower(regexp_replace(data, '^0x', '')) AS digits
    FROM unique_logs
    WHERE regexp_full_match(data, '(0x)?([0-9a-fA-F]{2})*')
), slots AS (
    SELECT *, unnest(range(length(digits) // 64)) AS slot FROM payloads
), words AS (
    SELECT tx_hash, log_index, slot, substr(digits, 64 * slot + 1, 64) AS word,
           '0' || ltrim(unhex(word)::BIT::VARCHAR, '0') AS bits
    FROM slots
), numbers AS (
    SELECT *, list_reduce(string_split(bits, '')::INTEGER[]::BIGNUM[],
                          lambda total, digit: total + total + digit) AS number
    FROM words
)
SELECT tx_hash, log_index, slot, number::VARCHAR AS uint_value,
       if(word < '8', number, number - ('115792089237316195423570985008687907853'
          || '269984665640564039457584007913129639936')::BIGNUM)::VARCHAR AS int_value,
       try_cast(int_value AS DECIMAL(38, 0)) AS int_number, '0x' || word[25:] AS address_value
FROM numbers
