WITH millionths AS (
  SELECT feedstock_type, (bag_weight::DECIMAL(30,6) * 1000000)::HUGEINT AS x,
         min(x) OVER () AS lo, max(x) OVER () AS hi
  FROM cleaned_applied_bags
  WHERE bag_weight IS NOT NULL AND feedstock_type IS NOT NULL
), binned AS (
  SELECT *, if(lo = hi, 1, least(20 * (x - lo) // greatest(hi - lo, 1) + 1, 20))::INTEGER AS bin
  FROM millionths
)
SELECT feedstock_type, bin, (20 * lo + (bin - 1) * (hi - lo)) / 2e7 AS lower_edge,
       (20 * lo + bin * (hi - lo)) / 2e7 AS upper_edge, count(*) AS bags
FROM binned
GROUP BY feedstock_type, bin, lo, hi
