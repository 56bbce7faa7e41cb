WITH unknown_ids AS (
  SELECT bag_id, count(*) AS scans, upper(regexp_replace(bag_id, '[^A-Za-z0-9]', '', 'g')) AS plain
  FROM orphan_bags
  GROUP BY bag_id
), known_ids AS (
  SELECT DISTINCT bag_id, upper(regexp_replace(bag_id, '[^A-Za-z0-9]', '', 'g')) AS plain
  FROM bag_production
), nearest AS (
  SELECT u.bag_id, k.bag_id AS candidate, levenshtein(u.plain, k.plain) AS slips
  FROM unknown_ids AS u JOIN known_ids AS k ON levenshtein(u.plain, k.plain) <= 1
  WHERE u.plain <> '' AND k.plain <> ''
  QUALIFY slips = min(slips) OVER (PARTITION BY u.bag_id)
), lists AS (
  SELECT bag_id, min(slips)::INTEGER AS distance, list_sort(list(candidate)) AS ids,
         if(count(*) = 1, min(candidate), NULL) AS suggested_bag_id
  FROM nearest
  GROUP BY bag_id
)
SELECT bag_id, scans, distance, coalesce(ids, []) AS candidate_ids, suggested_bag_id,
       suggested_bag_id IN (SELECT bag_id FROM bag_application WHERE bag_id IS NOT NULL)
         AS already_scanned
FROM unknown_ids LEFT JOIN lists USING (bag_id)
