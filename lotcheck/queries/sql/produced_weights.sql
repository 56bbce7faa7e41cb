SELECT bag_id, as_number(weight) AS produced_weight
FROM bag_production
WHERE bag_id <> '' AND produced_weight IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY bag_id)
