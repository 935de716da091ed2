-- Days with flows per token and class.
SELECT token, category, direction, count(*) AS days,
       row_number() OVER (ORDER BY count(*) DESC, token, category, direction) AS place
FROM daily_flows
GROUP BY token, category, direction
