WITH in_millionths AS (
  SELECT *, (applied_weight::DECIMAL(30,6) * 1000000)::HUGEINT AS applied,
         (produced_weight::DECIMAL(30,6) * 1000000)::HUGEINT AS produced,
         (2000 * abs(applied - produced) + produced) // (2 * produced) AS per_mille
  FROM weight_discrepancies
)
SELECT 'TYPE 8' AS anomaly_type, row_id, 'bag_application' AS sheet, bag_id AS record_id,
       [(per_mille // 10) || '.' || (per_mille % 10) || '%', round(applied_weight, 2)::VARCHAR,
        round(produced_weight, 2)::VARCHAR] AS figures
FROM in_millionths
UNION ALL
SELECT 'TYPE 9', row_id, 'bag_production', record_id,
       [round(bags_sum, 2)::VARCHAR, round(declared_kg, 2)::VARCHAR, round(difference_kg, 2)::VARCHAR]
FROM batch_total_mismatches
UNION ALL
SELECT 'TYPE 10', row_id, 'bag_application', bag_id, [applications::VARCHAR] FROM reused_bags
