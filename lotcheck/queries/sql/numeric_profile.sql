WITH numbers AS (
  SELECT column_name, as_number(cell)::DOUBLE AS x
  FROM sheet_columns LEFT JOIN sheet_cells USING (sheet, column_name)
  WHERE sheet = 'bag_production' AND column_name IN ('weight', 'co2e_persistent', 'co2e_100', 'spc')
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers
GROUP BY column_name
