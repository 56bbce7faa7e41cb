SELECT sheet, column_name,
       coalesce(list(as_number(cell) ORDER BY as_number(cell))
                FILTER (as_number(cell) IS NOT NULL), []) AS numbers
FROM sheet_columns LEFT JOIN sheet_cells USING (sheet, column_name)
WHERE kind = 'number'
GROUP BY sheet, column_name
