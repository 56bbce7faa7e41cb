SELECT row_id, bag_id, as_number(bag_weight) AS applied_weight, produced_weight,
       abs(applied_weight::DECIMAL(24,6) - produced_weight) / produced_weight AS deviation
FROM bag_application JOIN produced_weights USING (bag_id)
WHERE produced_weight > 0
  AND abs(applied_weight::DECIMAL(24,6) - produced_weight)
      > produced_weight::DECIMAL(24,6) * (SELECT weight_tolerance FROM settings)
