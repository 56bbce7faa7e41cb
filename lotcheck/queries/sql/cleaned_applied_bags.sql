SELECT *
FROM scans_as_cleaned
WHERE row_id IN (SELECT row_id FROM kept_rows WHERE sheet = 'bag_application')
