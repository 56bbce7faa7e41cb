SELECT row_id, coalesce(activity_id, '') AS record_id,
       coalesce(application_type, '') AS original_value
FROM biochar_application
WHERE original_value NOT IN (SELECT unnest(application_types) FROM settings)
