SELECT * EXCLUDE (landed_at) REPLACE (
         as_time(entry_time) AS entry_time, as_number(biochar_amount_kg) AS biochar_amount_kg,
         as_count(number_of_bags) AS number_of_bags,
         as_number(carbon_content_pct) AS carbon_content_pct,
         as_number(feedstock_amount) AS feedstock_amount, as_number(fuel_amount) AS fuel_amount,
         as_number(co2e_persistent) AS co2e_persistent, as_number(co2e_100) AS co2e_100,
         as_number(ch4) AS ch4, as_number(spc) AS spc,
         as_number(margin_of_safety) AS margin_of_safety,
         as_number(electricity_emission) AS electricity_emission,
         as_number(temp_1) AS temp_1, as_number(temp_2) AS temp_2, as_number(temp_3) AS temp_3),
       'auto-cleaned' AS _cleaning_note
FROM biochar_production
WHERE row_id IN (SELECT row_id FROM kept_rows WHERE sheet = 'biochar_production')
