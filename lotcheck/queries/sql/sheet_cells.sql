SELECT 'biochar_production' AS sheet, column_name, cell
FROM biochar_production
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
UNION ALL
SELECT 'bag_production', column_name, cell
FROM bag_production
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
UNION ALL
SELECT 'biochar_application', column_name, cell
FROM biochar_application
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
UNION ALL
SELECT 'bag_application', column_name, cell
FROM bag_application
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
