SELECT row_id, bag_id, weight, count(*) OVER (PARTITION BY bag_id) AS copies,
       row_number() OVER (PARTITION BY bag_id ORDER BY row_id) AS copy_number
FROM bag_production
WHERE bag_id <> ''
QUALIFY copies > 1
