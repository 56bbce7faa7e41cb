SELECT application_id, right(application_id, 6) AS short_id, count(bag_id) AS bags,
       coalesce(sum(bag_weight), 0)::DECIMAL(28,6) AS total_weight
FROM cleaned_applied_bags
WHERE application_id IS NOT NULL
GROUP BY application_id
