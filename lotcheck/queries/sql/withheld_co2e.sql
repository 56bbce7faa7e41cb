WITH classed AS (
  SELECT coalesce(feedstock_type, '') AS feedstock_type,
         if(as_number(co2e_persistent) > 0, as_number(co2e_persistent), 0) AS co2e,
         CASE WHEN row_id IN (SELECT row_id FROM cleaned_batches) THEN 'kept'
              WHEN is_missing(carbon_content_pct) THEN 'no_carbon' ELSE 'other' END AS fate
  FROM biochar_production
)
SELECT feedstock_type, count(*) FILTER (fate = 'kept') AS kept_batches,
       count(*) FILTER (fate = 'no_carbon') AS no_carbon_batches,
       count(*) FILTER (fate = 'other') AS other_batches,
       sum(if(fate = 'kept', co2e, 0))::DECIMAL(28,6) AS kept_co2e,
       sum(if(fate = 'no_carbon', co2e, 0))::DECIMAL(28,6) AS no_carbon_co2e,
       sum(if(fate = 'other', co2e, 0))::DECIMAL(28,6) AS other_co2e
FROM classed
GROUP BY feedstock_type
