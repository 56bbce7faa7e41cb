SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS row_position,
       row_id, bag_id, production_id, entry_time, weight, co2e_persistent
FROM bag_production
QUALIFY row_position <= 10
