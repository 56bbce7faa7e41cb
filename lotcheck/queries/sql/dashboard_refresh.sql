SELECT count(*) AS batches, coalesce(sum(biochar_amount_kg), 0)::DECIMAL(28,6) AS biochar_kg,
       coalesce(sum(co2e_persistent), 0)::DECIMAL(28,6) AS co2e_kg, co2e_kg / 1000 AS co2e_tonnes,
       avg(efficiency_pct) AS mean_efficiency_pct, (SELECT count(*) FROM filtered_bags) AS bags,
       (SELECT coalesce(sum(total_weight), 0)::DECIMAL(28,6) FROM cleaned_applications) AS applied_kg,
       (SELECT coalesce(sum(number_of_bags), 0)::BIGINT FROM cleaned_applications) AS applied_bags
FROM filtered_batch_detail
