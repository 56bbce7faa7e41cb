SELECT sheet, column_name, column_position, kind, count(c.sheet) AS sheet_rows,
       (count(*) OVER (PARTITION BY sheet))::INTEGER AS sheet_columns,
       count(*) FILTER (NOT is_missing(cell) AND CASE kind
         WHEN 'number' THEN as_number(cell) IS NULL WHEN 'count' THEN as_count(cell) IS NULL
         WHEN 'date' THEN as_date(cell) IS NULL WHEN 'time' THEN as_time(cell) IS NULL END
       ) AS unreadable_cells
FROM sheet_columns LEFT JOIN sheet_cells AS c USING (sheet, column_name)
GROUP BY sheet, column_name, column_position, kind
