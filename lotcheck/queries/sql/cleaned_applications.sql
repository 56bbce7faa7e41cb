SELECT * EXCLUDE (landed_at) REPLACE (
         as_time(entry_time) AS entry_time, as_number(total_weight) AS total_weight,
         as_date(application_date) AS application_date, as_count(number_of_bags) AS number_of_bags,
         as_number(charging_amount) AS charging_amount,
         as_number(co2e_persistent_exc_transport) AS co2e_persistent_exc_transport,
         as_number(co2e_100_exc_transport) AS co2e_100_exc_transport,
         as_number(ch4) AS ch4, as_number(spc) AS spc,
         as_number(biomass_transport_emission) AS biomass_transport_emission,
         as_number(biochar_transport_emission) AS biochar_transport_emission,
         as_number(margin_of_safety) AS margin_of_safety,
         as_number(emission_electricity) AS emission_electricity),
       'auto-cleaned' AS _cleaning_note
FROM biochar_application
WHERE row_id IN (SELECT row_id FROM kept_rows WHERE sheet = 'biochar_application')
