SELECT * FROM (VALUES
  (1, 'biochar_production', 'CLEANED_prod_batch'),
  (2, 'bag_production', 'CLEANED_bag_prod'),
  (3, 'biochar_application', 'CLEANED_app_batch'),
  (4, 'bag_application', 'CLEANED_bag_app')
) AS listed(sheet_order, sheet, cleaned_table)
