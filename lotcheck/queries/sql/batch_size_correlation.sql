SELECT count(*) AS pairs,
       if(count(DISTINCT number_of_bags) > 1 AND count(DISTINCT efficiency_pct) > 1,
          corr(number_of_bags, efficiency_pct), NULL) AS pearson_r,
       CASE WHEN abs(pearson_r) < 0.3 THEN 'weak' WHEN abs(pearson_r) < 0.7 THEN 'moderate'
            WHEN pearson_r IS NOT NULL THEN 'strong' END AS strength
FROM batch_figures
WHERE number_of_bags IS NOT NULL AND efficiency_pct IS NOT NULL
