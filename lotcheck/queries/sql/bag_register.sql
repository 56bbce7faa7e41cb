WITH made AS (
  SELECT bag_id, count(*) AS copies FROM bag_production WHERE bag_id <> '' GROUP BY bag_id
), used AS (
  SELECT bag_id, count(*) AS scans,
         list_sort(list(DISTINCT application_id) FILTER (application_id <> '')) AS ids
  FROM bag_application
  WHERE bag_id <> ''
  GROUP BY bag_id
)
SELECT bag_id, coalesce(copies, 0) AS production_rows, produced_weight,
       coalesce(scans, 0) AS applied_rows, coalesce(len(ids), 0) AS applications,
       coalesce(ids, []) AS application_ids
FROM made FULL JOIN used USING (bag_id) LEFT JOIN produced_weights USING (bag_id)
