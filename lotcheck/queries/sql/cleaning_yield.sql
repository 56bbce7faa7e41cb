SELECT sheet, cleaned_table,
       (SELECT count(*) FROM sheet_rows WHERE sheet = s.sheet) AS rows_in,
       (SELECT count(*) FROM kept_rows WHERE sheet = s.sheet) AS rows_clean,
       (SELECT count(*) FROM excluded_rows WHERE sheet = s.sheet) AS rows_removed
FROM sheet_names AS s
