WITH ids AS (
  SELECT if(sheet = 'biochar_production', record_id, production_id) AS batch_id,
         count(*) FILTER (sheet = 'biochar_production') AS batch_rows
  FROM sheet_rows
  WHERE batch_id <> ''
  GROUP BY batch_id
), applied AS (
  SELECT production_id AS batch_id, count(as_number(bag_weight)) AS scans,
         sum(as_number(bag_weight)) AS kg
  FROM bag_application
  WHERE bag_id <> ''
  GROUP BY production_id
)
SELECT batch_id, batch_rows, declared_kg, coalesce(bags, 0) AS bagged_rows,
       coalesce(bags_sum, 0) AS bagged_kg, coalesce(scans, 0) AS applied_rows,
       coalesce(kg, 0)::DECIMAL(28,6) AS applied_kg,
       (bagged_kg - applied_kg)::DECIMAL(28,6) AS remaining_kg
FROM ids
LEFT JOIN applied USING (batch_id)
LEFT JOIN declared_outputs ON activity_id = batch_id
LEFT JOIN bagged_totals ON production_id = batch_id
