SELECT row_id, coalesce(bag_id, '') AS record_id, weight AS original_value,
       as_number(weight) AS repaired_weight,
       if(repaired_weight IS NULL, 'FLAGGED → VALIDATION_QUEUE', 'AUTO-FIXED → CLEANED') AS action
FROM bag_production
WHERE contains(weight, ',')
