WITH scanned AS (
  SELECT application_id, count(*) AS bags, sum(as_number(bag_weight))::DECIMAL(28,6) AS bags_sum
  FROM bag_application
  WHERE bag_id <> '' AND application_id <> '' AND as_number(bag_weight) IS NOT NULL
  GROUP BY application_id
)
SELECT row_id, activity_id AS record_id, as_number(total_weight) AS declared_kg, bags, bags_sum,
       abs(bags_sum - declared_kg)::DECIMAL(28,6) AS difference_kg
FROM biochar_application JOIN scanned ON activity_id = application_id
WHERE difference_kg > 0.01
