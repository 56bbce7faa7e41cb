SELECT production_id, bags, bags_sum, declared_kg,
       CASE WHEN declared_kg IS NULL THEN 'undeclared'
            WHEN abs(bags_sum - declared_kg) <= 0.01 THEN 'balanced'
            WHEN bags_sum < declared_kg THEN 'short' ELSE 'over' END AS status
FROM bagged_totals LEFT JOIN declared_outputs ON activity_id = production_id
