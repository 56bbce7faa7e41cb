SELECT row_id, bag_id, production_id, weight, co2e_persistent, feedstock_type
FROM cleaned_bags
WHERE production_id <> '' AND production_id IN (SELECT activity_id FROM filtered_batch_detail)
