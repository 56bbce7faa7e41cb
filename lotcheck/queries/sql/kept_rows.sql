SELECT * FROM sheet_rows ANTI JOIN excluded_rows USING (sheet, row_id)
