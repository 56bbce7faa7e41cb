SELECT DISTINCT bag_id, application_id
FROM bag_application
WHERE bag_id <> '' AND application_id <> ''
