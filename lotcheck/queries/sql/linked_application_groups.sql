WITH RECURSIVE shared AS (
  SELECT bag_id, application_id, min(application_id) OVER (PARTITION BY bag_id) AS hub
  FROM (SELECT DISTINCT bag_id, application_id FROM bag_application)
  WHERE bag_id <> '' AND application_id <> ''
  QUALIFY count(*) OVER (PARTITION BY bag_id) > 1
), edges(here, there) AS (
  SELECT application_id, hub FROM shared UNION SELECT hub, application_id FROM shared
), reached(application_id, there) AS (
  SELECT here, here FROM edges
  UNION
  SELECT application_id, edges.there FROM reached JOIN edges ON reached.there = edges.here
), grouped AS (
  SELECT application_id, min(there) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
)
SELECT application_id, group_id, group_size, count(*) AS shared_bags
FROM grouped JOIN shared USING (application_id)
GROUP BY ALL
