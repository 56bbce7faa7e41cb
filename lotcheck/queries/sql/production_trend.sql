SELECT row_id,
       row_number() OVER (ORDER BY batch_date NULLS LAST, activity_id NULLS LAST, row_id)
         AS row_position,
       batch_date, activity_id, feedstock_type, biochar_amount_kg, co2e_persistent
FROM batch_figures
