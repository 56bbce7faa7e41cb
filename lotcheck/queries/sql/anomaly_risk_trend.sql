WITH fit AS (
  SELECT regr_slope(total_findings, bags) AS slope, regr_intercept(total_findings, bags) AS intercept,
         count(*) AS pairs, min(bags) AS lo, max(bags) AS hi,
         unnest(range(1, 31))::INTEGER AS point_number
  FROM batch_anomaly_counts
  WHERE bags IS NOT NULL
)
SELECT point_number, lo + (hi - lo) * (point_number - 1) / 29 AS bags,
       intercept + slope * bags AS fitted_findings, slope, intercept, pairs
FROM fit
WHERE lo < hi
