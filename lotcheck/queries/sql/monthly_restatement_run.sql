SELECT sheet, record_month, count(earlier.row_id) AS rows_before, count(later.row_id) AS rows_after,
       count(*) - rows_before AS rows_added, count(*) - rows_after AS rows_removed,
       coalesce(sum(earlier.kg), 0)::DECIMAL(28,6) AS kg_before,
       coalesce(sum(later.kg), 0)::DECIMAL(28,6) AS kg_after,
       CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after = 0 THEN 'withdrawn'
            WHEN rows_added + rows_removed > 0 THEN 'restated' ELSE 'unchanged' END AS status
FROM as_of(rows_by_month, '2025-11-30') AS earlier
FULL JOIN rows_by_month AS later USING (sheet, record_month, row_id)
GROUP BY sheet, record_month
