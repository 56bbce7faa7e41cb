SELECT row_id, activity_id, batch_date, feedstock_type, biochar_amount_kg, carbon_content_pct,
       co2e_persistent, efficiency_pct, number_of_bags, operator_label,
       carbon_content_pct IS NULL AS critical
FROM batch_figures
WHERE feedstock_type IN ('Paddy straw', 'Maize stover', 'Sawmill offcuts', 'Coconut shell')
  AND username <> 'operator.2@kilns.example'
  AND batch_date BETWEEN DATE '2025-02-01' AND DATE '2025-10-31'
