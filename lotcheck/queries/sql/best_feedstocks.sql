SELECT criterion, feedstock_type, mean_pct, batches
FROM feedstock_efficiency
UNPIVOT (mean_pct FOR criterion IN (mean_conversion_pct AS conversion, mean_carbon_pct AS carbon))
QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY round(mean_pct, 10) DESC, feedstock_type) = 1
