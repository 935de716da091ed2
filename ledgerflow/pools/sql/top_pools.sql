-- The ten pools with the most swaps.
SELECT row_number() OVER (ORDER BY swap_count DESC, pool) AS place, *
FROM (SELECT lower(pool_address) AS pool, count(*) AS swap_count FROM swap_logs_extract GROUP BY 1)
QUALIFY place <= 10
