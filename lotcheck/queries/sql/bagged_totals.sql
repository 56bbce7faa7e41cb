SELECT production_id, count(*) AS bags, sum(as_number(weight))::DECIMAL(28,6) AS bags_sum
FROM bag_production
WHERE bag_id <> '' AND production_id <> '' AND as_number(weight) IS NOT NULL
GROUP BY production_id
