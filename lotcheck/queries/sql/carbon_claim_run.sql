WITH last_batches AS (
  SELECT * FROM cleaned_batches WHERE activity_id <> ''
  QUALIFY row_id = max(row_id) OVER (PARTITION BY activity_id)
), last_events AS (
  SELECT * FROM cleaned_applications WHERE activity_id <> ''
  QUALIFY row_id = max(row_id) OVER (PARTITION BY activity_id)
), ledger AS (
  SELECT s.*, p.activity_id AS batch, coalesce(left(e.application_date::VARCHAR, 7), '') AS month,
         coalesce(e.application_type, '') AS kind, coalesce(p.feedstock_type, '') AS feedstock
  FROM cleaned_applied_bags AS s
  JOIN last_events AS e ON e.activity_id = s.application_id
  JOIN cleaned_bags AS b ON b.bag_id = s.bag_id
  JOIN last_batches AS p ON p.activity_id = b.production_id
  WHERE s.bag_id <> '' AND p.carbon_content_pct IS NOT NULL
  QUALIFY s.row_id = min(s.row_id) OVER (PARTITION BY s.bag_id)
)
SELECT month AS claim_month, kind AS application_type, feedstock AS feedstock_type,
       count(*) AS bags, count(DISTINCT batch) AS batches, count(DISTINCT application_id) AS events,
       coalesce(sum(bag_weight), 0)::DECIMAL(28,6) AS applied_kg,
       coalesce(sum(co2e_persistent_excl_transport), 0)::DECIMAL(28,6) AS gross_co2e,
       (coalesce(sum(biomass_emission_transport), 0)
        + coalesce(sum(biochar_emission_transport), 0))::DECIMAL(28,6) AS transport_co2e,
       (gross_co2e - transport_co2e)::DECIMAL(28,6) AS net_co2e
FROM ledger
GROUP BY month, kind, feedstock
