WITH fit AS (
  SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS pairs,
         min(x) AS lo, max(x) AS hi, unnest(range(1, 51))::INTEGER AS point_number
  FROM (SELECT carbon_content_pct::DOUBLE AS x, co2e_persistent::DOUBLE AS y FROM cleaned_batches)
  WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT point_number, lo + (hi - lo) * (point_number - 1) / 49 AS carbon_pct,
       intercept + slope * carbon_pct AS fitted_co2e, slope, intercept, pairs
FROM fit
WHERE lo < hi
