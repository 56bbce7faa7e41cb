SELECT row_id, bag_id, application_id,
       count(DISTINCT nullif(application_id, '')) OVER (PARTITION BY bag_id) AS applications
FROM bag_application
WHERE bag_id <> ''
QUALIFY applications > 1
