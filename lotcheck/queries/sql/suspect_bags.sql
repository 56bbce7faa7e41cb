SELECT bag_id, count(*) AS scans, min(row_id) AS first_row_id,
       bool_or(row_id IN (SELECT row_id FROM orphan_bags)) AS is_orphan,
       count(*) FILTER (row_id IN (SELECT row_id FROM weight_discrepancies)) AS discrepant_scans,
       count(DISTINCT nullif(application_id, '')) AS applications
FROM bag_application
WHERE bag_id <> ''
GROUP BY bag_id
HAVING is_orphan OR discrepant_scans > 0 OR applications > 1
