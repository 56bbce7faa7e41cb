SELECT row_id, bag_id, application_id, production_id
FROM bag_application ANTI JOIN bag_production USING (bag_id)
WHERE bag_id <> ''
