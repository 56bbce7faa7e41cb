SELECT * EXCLUDE (landed_at) REPLACE (
         as_time(entry_time) AS entry_time, as_number(weight) AS weight,
         as_number(co2e_persistent) AS co2e_persistent, as_number(co2e_100) AS co2e_100,
         as_number(ch4) AS ch4, as_number(spc) AS spc,
         as_number(margin_of_safety) AS margin_of_safety,
         as_number(electricity_emission) AS electricity_emission),
       'auto-cleaned' AS _cleaning_note
FROM bag_production
