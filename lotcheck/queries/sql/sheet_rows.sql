SELECT 'biochar_production' AS sheet, row_id, coalesce(activity_id, '') AS record_id,
       entry_time, username, landed_at, NULL AS production_id
FROM biochar_production
UNION ALL
SELECT 'bag_production', row_id, coalesce(bag_id, ''), entry_time, username, landed_at, production_id
FROM bag_production
UNION ALL
SELECT 'biochar_application', row_id, coalesce(activity_id, ''), entry_time, username, landed_at, NULL
FROM biochar_application
UNION ALL
SELECT 'bag_application', row_id, coalesce(bag_id, ''), entry_time, username, landed_at, production_id
FROM bag_application
