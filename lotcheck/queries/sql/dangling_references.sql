WITH links(link, sheet, record_id) AS (
  SELECT 'bag_to_batch', 'biochar_production', production_id FROM cleaned_bags
  UNION ALL
  SELECT 'scan_to_bag', 'bag_production', bag_id FROM cleaned_applied_bags
  UNION ALL
  SELECT 'scan_to_event', 'biochar_application', application_id FROM cleaned_applied_bags
), entered AS (
  SELECT DISTINCT sheet, record_id, 'removed' AS fate FROM sheet_rows
)
SELECT link, record_id AS parent_id, count(*) AS child_rows, coalesce(fate, 'never_entered') AS cause
FROM links LEFT JOIN entered USING (sheet, record_id) ANTI JOIN kept_rows USING (sheet, record_id)
WHERE record_id <> ''
GROUP BY ALL
