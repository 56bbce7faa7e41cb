WITH first_scans AS (
  SELECT bag_id, min(as_time(entry_time)) AS first_scan FROM bag_application GROUP BY bag_id
), stocked AS (
  SELECT * FROM cleaned_bags WHERE bag_id <> '' AND entry_time IS NOT NULL
), moves AS (
  SELECT feedstock_type, entry_time AS moved_at, weight, true AS is_in FROM stocked
  UNION ALL
  SELECT feedstock_type, if(first_scan > entry_time, first_scan, entry_time), weight, false
  FROM stocked JOIN first_scans USING (bag_id)
), months AS (
  SELECT coalesce(feedstock_type, '') AS feedstock_type,
         date_trunc('month', moved_at)::DATE AS stock_month,
         count(*) FILTER (is_in) AS bags_in, count(*) FILTER (NOT is_in) AS bags_out,
         coalesce(sum(weight) FILTER (is_in), 0)::DECIMAL(28,6) AS kg_in,
         coalesce(sum(weight) FILTER (NOT is_in), 0)::DECIMAL(28,6) AS kg_out
  FROM moves
  GROUP BY 1, 2
)
SELECT *, (sum(bags_in - bags_out) OVER so_far)::BIGINT AS stock_bags,
       (sum(kg_in - kg_out) OVER so_far)::DECIMAL(28,6) AS stock_kg
FROM months
WINDOW so_far AS (PARTITION BY feedstock_type ORDER BY stock_month)
