SELECT application_type,
       row_number() OVER (ORDER BY coalesce(sum(e.total_weight), 0) DESC, application_type)
         AS row_position,
       count(e.activity_id) AS events, coalesce(sum(e.total_weight), 0)::DECIMAL(28,6) AS total_weight,
       coalesce(sum(e.number_of_bags), 0)::BIGINT AS total_bags, is_valid
FROM application_events AS e JOIN biochar_application USING (row_id)
WHERE application_type IS NOT NULL
GROUP BY application_type, is_valid
