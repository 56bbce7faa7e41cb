WITH amounts AS (
  SELECT 'orders' AS sheet, o_orderkey AS order_key, NULL AS line,
         TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28,2)) AS amount
  FROM orders
  UNION ALL
  SELECT 'lineitem', l_orderkey, l_linenumber, TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(28,2))
  FROM lineitem
), line_totals AS (
  SELECT order_key, sum(amount) AS total FROM amounts WHERE sheet = 'lineitem' GROUP BY order_key
), raised(sheet, anomaly_type, order_key) AS (
  SELECT sheet, 'TYPE 2', order_key FROM amounts WHERE amount < 0
  UNION ALL
  SELECT sheet, 'TYPE 3', order_key FROM amounts WHERE amount IS NULL
  UNION ALL
  SELECT sheet, 'TYPE 4', order_key FROM amounts WHERE line IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_key, line) > 1
  UNION ALL
  SELECT 'lineitem', 'TYPE 7', l_orderkey FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
  UNION ALL
  SELECT 'lineitem', 'TYPE 9', order_key FROM amounts JOIN line_totals USING (order_key)
  WHERE sheet = 'orders' AND abs(amount - total) > 0.01
)
SELECT sheet, anomaly_type, order_key, count(*) AS findings FROM raised GROUP BY ALL
