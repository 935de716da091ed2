-- Each pool's daily volume at the rebuilt prices, and the swaps whose value they change.
WITH totals AS (
    SELECT r.pool, timezone('UTC', r.block_timestamp_utc)::DATE AS date, count(*) AS swaps,
           count(r.notional_usd) AS valued_swaps,
           coalesce(sum(replace(r.notional_usd::VARCHAR, '.', '')::BIGNUM)::VARCHAR, '0')
               AS billionths,
           count(r.notional_usd) FILTER (l.notional_usd IS NULL) AS recovered_swaps,
           count(l.notional_usd) FILTER (r.notional_usd IS NULL) AS lost_swaps,
           count(*) FILTER (r.notional_usd <> l.notional_usd) AS changed_swaps
    FROM swap_valuations r
    JOIN swaps_usd l USING (tx_hash, log_index)
    WHERE basis = 'rebuilt'
    GROUP BY ALL
)
SELECT pool, date, swaps, valued_swaps,
       try_cast(if(billionths[1] = '-', '-', '') || digits[:51] || '.' || digits[52:]
                AS DECIMAL(38, 9)) AS volume_usd,
       recovered_swaps, lost_swaps, changed_swaps
FROM (SELECT *, lpad(ltrim(billionths, '-'), 60, '0') AS digits FROM totals)
