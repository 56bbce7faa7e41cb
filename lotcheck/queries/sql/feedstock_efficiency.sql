SELECT feedstock_type,
       row_number() OVER (ORDER BY sum(hundredths) / count(hundredths) DESC NULLS LAST, feedstock_type)
         AS row_position,
       avg(efficiency_pct) AS mean_conversion_pct,
       coalesce(sum(biochar_amount_kg), 0)::DECIMAL(28,6) AS total_biochar_kg,
       avg(carbon_content_pct) AS mean_carbon_pct,
       coalesce(sum(co2e_persistent), 0)::DECIMAL(28,6) AS total_co2e, count(activity_id) AS batches
FROM batch_figures
WHERE feedstock_type IS NOT NULL
GROUP BY feedstock_type
