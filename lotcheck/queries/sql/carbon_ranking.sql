SELECT row_id,
       row_number() OVER (ORDER BY carbon_content_pct DESC NULLS LAST, activity_id NULLS LAST, row_id)
         AS row_position,
       activity_id, right(activity_id, 6) AS short_id, feedstock_type, carbon_content_pct,
       carbon_content_pct IS NULL AS is_missing, coalesce(carbon_content_pct, 0) AS display_pct
FROM cleaned_batches
