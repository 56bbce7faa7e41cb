SELECT row_id, activity_id AS record_id, as_number(biochar_amount_kg) AS declared_kg, bags, bags_sum,
       abs(bags_sum - declared_kg)::DECIMAL(28,6) AS difference_kg
FROM biochar_production JOIN bagged_totals ON activity_id = production_id
WHERE difference_kg > (SELECT batch_tolerance_kg FROM settings)
