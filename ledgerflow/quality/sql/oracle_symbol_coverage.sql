-- Prices without a symbol, and the reporting feeds, per day.
SELECT timezone('UTC', block_timestamp_utc)::DATE AS date, count(*) AS row_count,
       count(*) - count(symbol) AS null_symbols, list_sort(list_distinct(list(symbol))) AS symbols
FROM oracle_prices
GROUP BY 1
