SELECT row_id, activity_id, feedstock_type, biochar_amount_kg, co2e_persistent, carbon_content_pct
FROM cleaned_batches
WHERE co2e_persistent IS NOT NULL AND carbon_content_pct IS NOT NULL
