WITH options(filter_name, option_value) AS (
  SELECT 'feedstock', feedstock_type FROM batch_figures
  UNION SELECT 'username', username FROM batch_figures
  UNION SELECT 'first_date', min(batch_date)::VARCHAR FROM batch_figures
  UNION SELECT 'last_date', max(batch_date)::VARCHAR FROM batch_figures
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS row_position
FROM options
WHERE option_value IS NOT NULL
