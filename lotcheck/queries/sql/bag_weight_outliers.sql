WITH weighed AS (
  SELECT row_id, bag_id, feedstock_type, weight,
         quantile_cont(weight::DECIMAL(24,8), 0.25) OVER same_feedstock AS low,
         quantile_cont(weight::DECIMAL(24,8), 0.75) OVER same_feedstock AS high
  FROM cleaned_bags
  WHERE weight IS NOT NULL AND feedstock_type IS NOT NULL
  WINDOW same_feedstock AS (PARTITION BY feedstock_type)
)
SELECT row_id, bag_id, feedstock_type, weight, low::DOUBLE AS q1, high::DOUBLE AS q3,
       if(weight < low, 'low', 'high') AS side
FROM weighed
WHERE weight NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
