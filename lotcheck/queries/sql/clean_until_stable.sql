-- A surviving bag had no copies, so its weight stands. The second pass can only find new orphans,
-- and removing scans makes no other row fail.
SELECT sheet, row_id, record_id, 1 AS removed_in_round FROM excluded_rows
UNION ALL
SELECT 'bag_application', row_id, bag_id, 2
FROM cleaned_applied_bags ANTI JOIN cleaned_bags USING (bag_id)
WHERE bag_id <> ''
