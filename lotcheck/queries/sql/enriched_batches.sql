SELECT row_id, activity_id, efficiency_pct, batch_date, operator_tag,
       carbon_content_pct IS NULL AS has_anomaly
FROM batch_figures
