SELECT *
FROM scans_as_cleaned
WHERE row_id NOT IN (SELECT row_id FROM found WHERE sheet = 'bag_application')
