-- A guess at what each emitter reports, from its lower median answer.
WITH medians AS (
    SELECT contract AS emitter, symbol AS listed_symbol, count(*) AS answers,
           list_sort(list(answer_raw))[(count(*) + 1) // 2] / pow(10, coalesce(decimals, 8))
               AS median_price
    FROM oracle_answers
    LEFT JOIN oracle_feeds ON aggregator = contract
    WHERE contract IS NOT NULL AND answer_raw IS NOT NULL
    GROUP BY contract, symbol, decimals
)
SELECT *, CASE WHEN median_price BETWEEN 0.9 AND 1.1 THEN 'stable'
               WHEN median_price > 100 THEN 'volatile' ELSE 'unknown' END AS guess,
       listed_symbol IS NULL AS is_heuristic
FROM medians
