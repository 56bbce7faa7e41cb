SELECT username, operator_label, coalesce(sum(co2e_persistent), 0)::DECIMAL(28,6) AS total_co2e,
       count(activity_id) AS batches
FROM batch_figures
WHERE username IS NOT NULL
GROUP BY username, operator_label
