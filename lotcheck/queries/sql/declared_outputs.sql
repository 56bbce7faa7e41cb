SELECT activity_id, as_number(biochar_amount_kg) AS declared_kg
FROM biochar_production
WHERE activity_id <> '' AND declared_kg IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY activity_id)
