SELECT sheet, column_name, count(*) FILTER (is_missing(cell)) AS missing_count,
       ((2000 * missing_count + count(*)) // (2 * count(*))) / 10 AS missing_pct
FROM sheet_cells
GROUP BY sheet, column_name
HAVING missing_count > 0
