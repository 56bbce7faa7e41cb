SELECT *
FROM bags_as_cleaned
WHERE row_id NOT IN (SELECT row_id FROM duplicate_bags WHERE copy_number > 1)
  AND row_id NOT IN (
    SELECT row_id FROM found WHERE row_sheet = 'bag_production' AND is_flagged AND type_number <> 4)
