WITH reasons AS (
  SELECT sheet, row_id, list_sort(list(DISTINCT type_number)) AS types
  FROM found
  WHERE is_flagged AND type_number <> 9
  GROUP BY ALL
)
SELECT sheet, row_id, record_id, coalesce(types, []) AS own_types,
       types IS NOT NULL AS removed_by_row
FROM sheet_rows LEFT JOIN reasons USING (sheet, row_id)
QUALIFY types IS NOT NULL OR (record_id <> '' AND count(types) OVER (PARTITION BY sheet, record_id) > 0)
