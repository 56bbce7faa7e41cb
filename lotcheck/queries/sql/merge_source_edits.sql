WITH bag_edits AS (
  SELECT * FROM source_edits WHERE sheet = 'bag_production'
), winners AS (
  SELECT row_id, field, new_value, true AS is_set
  FROM bag_edits
  WHERE edit_kind = 'set'
  QUALIFY row_number() OVER (PARTITION BY row_id, field ORDER BY edited_at DESC, edit_id DESC) = 1
), cells AS (
  SELECT row_id, field, cell
  FROM bag_production
  UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_id, landed_at))))
), merged AS (
  SELECT row_id, map_from_entries(list((field, if(is_set, new_value, cell)))) AS c,
         count(is_set)::INTEGER AS cells_set
  FROM cells LEFT JOIN winners USING (row_id, field)
  WHERE row_id NOT IN (SELECT row_id FROM bag_edits WHERE edit_kind = 'delete')
  GROUP BY row_id
)
SELECT row_id, c['entry_time'] AS entry_time, c['username'] AS username, c['bag_id'] AS bag_id,
       c['production_id'] AS production_id, c['weight'] AS weight,
       c['co2e_persistent'] AS co2e_persistent, c['co2e_100'] AS co2e_100, c['ch4'] AS ch4,
       c['spc'] AS spc, c['margin_of_safety'] AS margin_of_safety,
       c['electricity_emission'] AS electricity_emission, c['feedstock_type'] AS feedstock_type,
       cells_set
FROM merged
