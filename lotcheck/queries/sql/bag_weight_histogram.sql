WITH millionths AS (
  SELECT (weight::DECIMAL(30,6) * 1000000)::HUGEINT AS x FROM bags_as_cleaned WHERE weight IS NOT NULL
), bins AS (
  SELECT unnest(range(1, if(min(x) = max(x), 2, 21))) AS bin, min(x) AS lo, max(x) AS hi
  FROM millionths
  HAVING count(*) > 0
)
SELECT bin::INTEGER AS bin, (20 * lo + (bin - 1) * (hi - lo)) / 2e7 AS lower_edge,
       (20 * lo + bin * (hi - lo)) / 2e7 AS upper_edge,
       (SELECT count(*) FROM millionths
        WHERE 20 * (x - lo) >= (bin - 1) * (hi - lo)
          AND (20 * (x - lo) < bin * (hi - lo) OR bin = 20 OR lo = hi)) AS bags
FROM bins
