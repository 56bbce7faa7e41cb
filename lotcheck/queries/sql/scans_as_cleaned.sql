SELECT * EXCLUDE (landed_at) REPLACE (
         as_time(entry_time) AS entry_time, as_number(bag_weight) AS bag_weight,
         as_number(co2e_persistent_excl_transport) AS co2e_persistent_excl_transport,
         as_number(co2e_100_excl_transport) AS co2e_100_excl_transport,
         as_number(ch4) AS ch4, as_number(spc) AS spc,
         as_number(biomass_emission_transport) AS biomass_emission_transport,
         as_number(biochar_emission_transport) AS biochar_emission_transport,
         as_number(margin_of_safety) AS margin_of_safety,
         as_number(emission_electricity) AS emission_electricity),
       'auto-cleaned' AS _cleaning_note
FROM bag_application
