WITH per_row AS (SELECT row_sheet AS sheet, row_id, count(*) AS raised FROM found GROUP BY ALL)
SELECT sheet, row_id, r.record_id, coalesce(raised, 0) AS findings, removed_by_row IS NULL AS kept
FROM sheet_rows AS r
LEFT JOIN per_row USING (sheet, row_id)
LEFT JOIN excluded_rows USING (sheet, row_id)
