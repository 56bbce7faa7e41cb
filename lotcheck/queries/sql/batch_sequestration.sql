SELECT row_id, activity_id, feedstock_type, as_number(biochar_amount_kg) AS biochar_amount_kg,
       as_number(co2e_persistent) AS co2e_persistent,
       as_number(carbon_content_pct) AS carbon_content_pct
FROM biochar_production
