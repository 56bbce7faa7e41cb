SELECT row_id, bag_id, as_time(b.entry_time) AS entry_time, as_date(b.entry_time) AS entry_date,
       as_number(b.weight) AS weight, is_missing(b.weight) AS weight_missing,
       as_number(co2e_persistent) AS co2e_persistent, as_number(co2e_100) AS co2e_100,
       as_number(ch4) AS ch4, as_number(spc) AS spc, as_number(margin_of_safety) AS margin_of_safety,
       as_number(electricity_emission) AS electricity_emission
FROM bag_production AS b
