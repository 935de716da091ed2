-- The five most frequent categories and directions.
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, class_value) AS place,
       class_value, count(*) AS row_count
FROM (SELECT unnest(['category', 'direction']) AS column_name,
             unnest([category, direction]) AS class_value
      FROM transfers_classify)
GROUP BY column_name, class_value
QUALIFY place <= 5
