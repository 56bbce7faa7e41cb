SELECT 'bag_production' AS sheet, row_id, 'weight' AS field, coalesce(bag_id, '') AS record_id
FROM bag_production
WHERE is_missing(weight)
UNION ALL
SELECT 'biochar_production', row_id, 'carbon_content_pct', coalesce(activity_id, '')
FROM biochar_production
WHERE is_missing(carbon_content_pct)
