-- Each basket pool's daily close against its previous one.
WITH closes AS (
    SELECT lower(pool_address) AS pool, timezone('UTC', observed_at)::DATE AS date,
           count(*) AS readings, last(virtual_price ORDER BY observed_at, reading_id) AS close_price
    FROM pool_readings
    WHERE virtual_price > 0
    GROUP BY 1, 2
)
SELECT *, lag(date) OVER by_day AS previous_date,
       (close_price::DOUBLE / lag(close_price) OVER by_day - 1) * 10000 AS drift_bps
FROM closes
WINDOW by_day AS (PARTITION BY pool ORDER BY date)
